"""Raw JSON listing records: line ingest with rejects, document scan, flattening.

Scrapers deliver one JSON object per line.  Lines are parsed inside Spark with
a declared schema (no schema inference pass over the data); every top-level
field is read as text first, so a number sent as a string, or a nested value
where a scalar was expected, never makes a record corrupt.  Nested objects
are then parsed with their own schemas and flattened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.functions import number_from_text
from quadra.runtime import fresh_output_dir, materialize

# Top-level members of a listing object, all read as text.
LISTING_FIELDS = [
    "finalidade", "bairro", "preco", "area_m2", "quartos", "suites", "banheiros", "vagas",
    "ano", "mes", "date", "geo", "fotos", "anunciante",
]
NUMERIC_FIELDS = ["preco", "area_m2", "quartos", "suites", "banheiros", "vagas", "ano", "mes"]
GEO_SCHEMA = "uf string, cidade string, coords struct<lat: string, lon: string>"
CORRUPT = "_corrupt_record"
_STRICT = {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "false"}


def _top_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in LISTING_FIELDS]
        + [T.StructField(CORRUPT, T.StringType())]
    )


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def classify_lines(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_obj`` (the parsed top-level fields) and ``reason`` (NULL when accepted).

    Reasons: ``empty`` (blank line), ``not_object`` (valid JSON whose top level
    is not an object, e.g. ``null`` or an array), ``not_json`` (anything else:
    truncated, single-quoted, a leading byte-order mark, trailing junk).
    """
    p = F.col(payload)
    t = _trimmed(p)
    opts = {**_STRICT, "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}
    obj = F.from_json(p, _top_schema(), opts)
    # A whole line is one JSON value if it can stand both as a member and as the only element of an
    # array: no line closes both wrappers early.
    wrapped = F.from_json(F.concat(F.lit('{"v":'), p, F.lit("}")), "v string", _STRICT)
    listed = F.from_json(F.concat(F.lit("["), p, F.lit("]")), "array<string>", _STRICT)
    valid = (wrapped.getField("v").isNotNull() & (F.size(listed) == 1)) | (t == "null")
    is_object = valid & t.startswith("{") & obj.isNotNull() & obj.getField(CORRUPT).isNull()
    reason = (
        F.when(p.isNull() | (t == ""), F.lit("empty"))
        .when(is_object, F.lit(None).cast("string"))
        .when(valid, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return df.select("*", obj.alias("_obj"), reason.alias("reason"))


def listing_columns(obj: str = "_obj") -> list[Column]:
    """Typed, flattened listing columns from the parsed object."""
    o = F.col(obj)
    geo = F.from_json(o.getField("geo"), GEO_SCHEMA)
    cols = [o.getField("finalidade").alias("finalidade"), o.getField("bairro").alias("bairro")]
    cols += [number_from_text(o.getField(f)).alias(f) for f in NUMERIC_FIELDS]
    cols += [
        o.getField("date").alias("date_text"),
        geo.getField("uf").alias("geo_uf"),
        geo.getField("cidade").alias("geo_cidade"),
        number_from_text(geo.getField("coords").getField("lat")).alias("geo_lat"),
        number_from_text(geo.getField("coords").getField("lon")).alias("geo_lon"),
        F.from_json(o.getField("fotos"), "array<string>").alias("fotos"),
        F.get_json_object(o.getField("anunciante"), "$.tipo").alias("anunciante_tipo"),
    ]
    return cols


def document_listings(docs: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``listings`` (each as JSON text on one line) to documents; NULL for invalid ones.

    A document is valid if the whole text is one JSON object, or an array of
    objects and nothing else.
    """
    text = F.col(content)
    items = F.from_json(text, "array<map<string,string>>", _STRICT)  # NULL for what is no object
    only_objects = _trimmed(text).startswith("[") & F.forall(items, lambda x: x.isNotNull())
    is_array = (F.col("reason") == "not_object") & only_objects
    whole = F.when(F.col("reason").isNull(), F.concat(F.lit("["), text, F.lit("]"))).when(is_array, text)
    found = F.from_json(whole, "array<string>", _STRICT)
    return classify_lines(docs, content).withColumn("listings", found).drop("_obj", "reason")


def ingest_lines(
    df: DataFrame, keys: list[str] | None = None, payload: str = "payload"
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into accepted listings and rejects ``(keys..., reason)``.

    Both come from one classification; accepted and rejected rows together
    are all input rows, none twice.
    """
    keys = keys if keys is not None else ["doc_id", "batch", "line_no", "received_at"]
    classified = classify_lines(df, payload)
    accepted = classified.filter(F.col("reason").isNull()).select(*keys, *listing_columns())
    rejected = classified.filter(F.col("reason").isNotNull()).select(*keys, "reason")
    return accepted, rejected


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level ``parent<sep>child`` columns (recursively).

    Arrays and maps are kept as they are.  Where two columns would get one
    name, the less nested one keeps it and the other gets ``_2`` (or the next
    free number) at its end.
    """

    def leaves(prefix: list[str], dtype: T.StructType) -> list[list[str]]:
        found = []
        for f in dtype.fields:
            path = [*prefix, f.name]
            found += leaves(path, f.dataType) if isinstance(f.dataType, T.StructType) else [path]
        return found

    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    paths = leaves([], df.schema)
    plain = {sep.join(p) if exact else sep.join(p).lower() for p in paths}
    names: dict[int, str] = {}
    taken: set[str] = set()
    for i in sorted(range(len(paths)), key=lambda i: len(paths[i])):
        name, n = sep.join(paths[i]), 2
        while (key := name if exact else name.lower()) in taken or n > 2 and key in plain:
            name, n = f"{sep.join(paths[i])}_{n}", n + 1
        taken.add(key)
        names[i] = name
    columns = []
    for i, (first, *rest) in enumerate(paths):
        c = df[f"`{first}`"]
        for part in rest:
            c = c.getField(part)
        columns.append(c.alias(names[i]))
    return df.select(*columns)


def read_records(records: DataFrame, folder: str, sep: str = ".") -> DataFrame:
    """Flat columns for all members of JSON objects, given as one text column without line breaks.

    The texts are written to ``folder``, where Spark finds out their members.
    Member names count exactly, case included.
    """
    spark = records.sparkSession
    records.write.mode("overwrite").text(folder)
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        found = spark.read.json(folder)
        return flatten_nested(found.toDF(*found.columns), sep)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def scan_json(spark: SparkSession, path: str, folder: str, sep: str = "_") -> tuple[DataFrame, DataFrame]:
    """Listings of JSON files with flat columns, and the rejected lines: file, value, reason.

    A file is one document (see ``document_listings``) or JSON Lines.  In a
    document, what follows an object that has a line to itself starts with a
    bracket, a brace or a comma; a file with more such objects than such lines
    is JSON Lines, however many of its lines are broken.  Only other files are
    read as a whole, and if they are no valid document their lines count after all.
    Records are kept under ``folder``.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), "value")
    lines = materialize(classify_lines(lines, "value").where("NOT reason <=> 'empty'").select("file", "value", "reason"))
    alone, follows = F.count_if(F.col("reason").isNull()), F.count_if(F.ltrim("value").rlike(r"^[\]},]"))
    files = lines.groupBy("file").agg(alone.alias("alone"), follows.alias("follows"), F.count("reason").alias("broken"))
    whole = [r.file for r in files.where("broken > 0 AND alone <= follows").select("file").collect()]
    if not whole:
        return read_records(lines.where("reason IS NULL").select("value"), folder, sep), lines.where("reason IS NOT NULL")
    name = F.col("_metadata.file_path")
    texts = spark.read.text(path, wholetext=True).where(name.isin(whole)).select(name.alias("file"), "value")
    documents = materialize(document_listings(texts, "value").where("listings IS NOT NULL").select("file", "listings"))
    lines = lines.join(F.broadcast(documents.select("file")), "file", "left_anti")
    records = lines.where("reason IS NULL").select("value").union(documents.select(F.explode("listings")))
    return read_records(records, folder, sep), lines.where("reason IS NOT NULL")


def read_json_listings(spark: SparkSession, path: str, sep: str = "_") -> DataFrame:
    """Listings of JSON documents or JSON Lines files with flat columns; ``scan_json`` also gives the rejects."""
    return scan_json(spark, path, fresh_output_dir(spark, "json_listings"), sep)[0]
