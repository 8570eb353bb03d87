"""The classifier's feature stages on made-up texts: labels, tokens, hashed
counts and inverse document frequencies."""

import math

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revlens.functions.lists import nonblank_items
from revlens.ml.classifier import sentiment_pipeline


def test_nonblank_items(spark):
    df = spark.createDataFrame([(" a, ,b,, c ,",)], "v string")
    assert df.select(nonblank_items(F.col("v"))).first()[0] == ["a", "b", "c"]


def test_feature_stages(spark):
    texts = [("Tasty food, tasty_drinks!", 5.0), ("Awful food", 1.0), ("fine", 3.0), ("food food", 4.0),
             ("tasty", 2.0), ("food", 3.0)]
    df = spark.createDataFrame(texts, "text string, stars double")
    model = sentiment_pipeline(min_doc_freq=2, max_iter=5).fit(df)
    out = model.transform(df).select("text", "tokens", "label", "tf", "features").collect()
    rows = {r["text"]: r for r in out}
    assert rows["Tasty food, tasty_drinks!"]["tokens"] == ["tasty", "food", "tasty", "drinks"]
    assert rows["fine"]["tokens"] == ["fine"]
    assert [r["label"] for r in out] == [1.0, 0.0, 0.0, 1.0, 0.0, 0.0]
    for r in out:
        assert sum(r["tf"].toArray()) == len(r["tokens"])
    idf = model.stages[-2].idf.toArray()
    n = len(texts)
    doc_freq = {}
    for r in out:
        for i in set(r["tf"].indices):
            doc_freq[i] = doc_freq.get(i, 0) + 1
    for i, df_count in doc_freq.items():
        want = math.log((n + 1) / (df_count + 1)) if df_count >= 2 else 0.0
        assert math.isclose(idf[i], want, rel_tol=1e-9)


def test_stop_word_removal_option(spark):
    df = spark.createDataFrame([("these were wonderful days", 5.0), ("those were awful days", 1.0)],
                               "text string, stars double")
    model = sentiment_pipeline(min_doc_freq=1, max_iter=3, remove_stop_words=True).fit(df)
    kept = [r[0] for r in model.transform(df).select("kept_tokens").collect()]
    assert kept == [["wonderful", "days"], ["awful", "days"]]
