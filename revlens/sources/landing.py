"""Landing delivered JSON lines as typed tables.

Every delivered line is parsed once into Spark's ``VARIANT`` type, which
keeps the JSON value types, so validation is exact: a line is valid when it
is one JSON object whose key field is a non-empty string and whose declared
fields are each absent, null or of their declared type (any number for a
double, an integer literal for a bigint, a string for text).  Unknown fields
are ignored.  Valid lines become typed rows; invalid ones go to a quarantine
table with the reason.  Rows repeated with the same file and line number
are one line.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens import schemas
from revlens.sources import tables
from revlens.sources.storage import load_with_retry

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC = _INTEGRAL + ("DOUBLE", "FLOAT")

COUNT_SCHEMA = "dataset string, lines bigint, landed bigint, quarantined bigint"
QUARANTINE_COLUMNS = ["dataset", "file", "line_no", "received_at", "line", "reason"]


def field_present(v: Column, name: str) -> Column:
    """True when the object has field ``name`` (an explicit null counts)."""
    return F.variant_get(v, f"$.{name}", "variant").isNotNull()


def field_type_ok(v: Column, name: str, data_type: T.DataType) -> Column:
    """True when field ``name`` is absent, null, or of ``data_type``."""
    raw = F.variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    if isinstance(data_type, T.StringType):
        ok = kind == "STRING"
    elif isinstance(data_type, T.LongType):
        ok = kind.isin(*_INTEGRAL)
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        ok = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    else:
        raise TypeError(f"no rule for {data_type}")
    return raw.isNull() | F.is_variant_null(raw) | ok


def typed_field(v: Column, field: T.StructField) -> Column:
    return F.try_variant_get(v, f"$.{field.name}", field.dataType.simpleString()).alias(field.name)


def parse_lines(raw: DataFrame) -> DataFrame:
    """Distinct delivered lines with their parsed value ``v`` and the
    ``reason`` a line is invalid (null when valid)."""
    # Rows with the same file and line number are identical copies, so a
    # hash distinct keeps each line once and merges copies map-side.
    return with_values(raw.select("file", "line_no", "received_at", "dataset", "line").distinct())


def with_values(lines: DataFrame) -> DataFrame:
    """``lines``, copies included, with ``v`` and ``reason`` of :func:`parse_lines`."""
    # The parser stops after the first value, so a line is also read inside an
    # array and inside an object: both are well-formed only if nothing but the
    # one value stands between the brackets.
    listed = F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), "line", F.lit("}")))
    parsed = lines.withColumn("v", F.when(nested.isNotNull(), F.variant_get(listed, "$[0]", "variant")))
    reason = F.when(F.col("v").isNull(), F.lit("not json"))
    reason = reason.when(~F.schema_of_variant(F.col("v")).startswith("OBJECT<"), F.lit("not an object"))
    for dataset, (_, key, schema) in schemas.DATASETS.items():
        is_ds = F.col("dataset") == dataset
        key_raw = F.variant_get(F.col("v"), f"$.{key}", "variant")
        key_ok = ((F.schema_of_variant(key_raw) == "STRING")
                  & (F.try_variant_get(F.col("v"), f"$.{key}", "string") != ""))
        bad_fields = F.filter(
            F.array(*[F.when(~field_type_ok(F.col("v"), f.name, f.dataType), F.lit(f.name))
                      for f in schema.fields]),
            lambda x: x.isNotNull())
        reason = (reason.when(is_ds & ~F.coalesce(key_ok, F.lit(False)), F.lit(f"bad key {key}"))
                  .when(is_ds & (F.size(bad_fields) > 0),
                        F.concat(F.lit("bad type: "), F.array_join(bad_fields, ","))))
    reason = reason.when(~F.col("dataset").isin(*schemas.DATASETS), F.lit("unknown dataset"))
    return parsed.withColumn("reason", reason)


def typed_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    """Valid lines of ``dataset`` as rows of its declared schema plus
    ``file, line_no, received_at``."""
    _, _, schema = schemas.DATASETS[dataset]
    return (parsed.where((F.col("dataset") == dataset) & F.col("reason").isNull())
            .select(*[typed_field(F.col("v"), f) for f in schema.fields],
                    "file", "line_no", "received_at"))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def line_counts(parsed: DataFrame) -> DataFrame:
    """Lines, landed and quarantined lines per dataset."""
    return (parsed.groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("landed"),
                 F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined")))


def land_raw_datasets(raw: DataFrame, root: str, mode: str = "overwrite", suffix: str = "") -> DataFrame:
    """Land ``raw`` under ``root``: ``<root>/<table><suffix>`` per dataset and
    ``<root>/quarantine``; a rerun replaces earlier output.  Returns counts
    per dataset.

    The parsed lines are persisted for the five writes and the counts; a
    lost executor only recomputes its own partitions from the raw table.
    """
    parsed = parse_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for dataset, (table, _, _) in schemas.DATASETS.items():
            typed_rows(parsed, dataset).write.mode(mode).parquet(f"{root}/{table}{suffix}")
        quarantine_rows(parsed).write.mode(mode).parquet(f"{root}/quarantine")
        counts = line_counts(parsed).collect()
    finally:
        parsed.unpersist()
    return raw.sparkSession.createDataFrame([tuple(r) for r in counts], COUNT_SCHEMA)


def land_raw_datasets_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Land the ``raw_lines`` table of ``source`` under ``root`` (a fresh
    work folder when not given)."""
    from revlens.session import new_work_folder

    return land_raw_datasets(tables.raw_lines(spark, source), root or new_work_folder(spark, "landed"))


def valid_line_sql(datasets=None) -> str:
    """DuckDB condition: the parsed object ``j`` of a line of ``dataset`` is
    valid (same rule as :func:`parse_lines`)."""
    checks = []
    for dataset, (_, key, schema) in schemas.DATASETS.items():
        if datasets and dataset not in datasets:
            continue
        conds = [f"json_type(j, '$.{key}') = 'VARCHAR'", f"j->>'$.{key}' <> ''"]
        for f in schema.fields:
            t = f"json_type(j, '$.{f.name}')"
            if isinstance(f.dataType, T.StringType):
                allowed = "('VARCHAR', 'NULL')"
            elif isinstance(f.dataType, T.LongType):
                allowed = "('BIGINT', 'UBIGINT', 'NULL')"
            else:
                allowed = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
            conds.append(f"({t} IS NULL OR {t} IN {allowed})")
        checks.append(f"(dataset = '{dataset}' AND {' AND '.join(conds)})")
    return f"coalesce(j IS NOT NULL AND ({' OR '.join(checks)}), false)"


#: DuckDB query: distinct delivered lines with their parsed object ``j``.
PARSED_LINES_SQL = """
SELECT dataset, file, line_no, received_at,
       CASE WHEN json_valid(trim(line)) AND json_type(trim(line)::JSON) = 'OBJECT'
            THEN trim(line)::JSON END AS j
FROM (SELECT DISTINCT ON (file, line_no) * FROM raw_lines)
"""


def landing_counts_sql() -> str:
    """Reference SQL (DuckDB) for the landing counts."""
    valid = valid_line_sql()
    return f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT dataset, count(*) AS lines,
       count(*) FILTER (WHERE {valid}) AS landed,
       count(*) FILTER (WHERE NOT {valid}) AS quarantined
FROM p GROUP BY dataset
"""


def read_json_lines(spark: SparkSession, source: str) -> DataFrame:
    """The lines of the four JSON-lines datasets ``<source>/<table>.json``,
    in the shape of delivered raw lines; every line counts, equal ones too."""
    parts = [load_with_retry(spark, tables.table_path(source, table, "json"), "text").select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.lit(dataset).alias("dataset"),
        F.col("value").alias("line")) for dataset, (table, _, _) in schemas.DATASETS.items()]
    return reduce(DataFrame.unionByName, parts)


def land_json_datasets(spark: SparkSession, source: str, root: str, mode: str = "overwrite") -> DataFrame:
    """Land the four JSON-lines datasets of ``source`` as the Parquet tables
    that every report job starts from, with ``root`` as its source.  Invalid
    lines go to ``<root>/quarantine``.  Returns counts per dataset."""
    return land_raw_datasets(read_json_lines(spark, source), root, mode, suffix=".parquet")
