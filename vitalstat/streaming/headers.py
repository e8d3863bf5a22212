"""Which landed files a table takes in, by the names in their header lines.

Before a refresh, the header line of every new file is compared with the layouts that
the table accepts. The outcome is recorded beside the table's stream progress, so each
file is judged once. Files with another header are refused: the stream passes over them,
they stay where they landed, and a rebuild of the table judges them anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DELIMITERS = {"csv": ",", "tsv": "\t"}
JUDGED = "file_path string, names array<string>, accepted boolean"
_FIELD = r'{0}("(?:[^"]++|"")*+"|[^{0}]*+)'


def listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """(path, file_path, modified, extension) of the non-empty files directly in a folder,
    but for hidden ones. No file content is read."""
    files = spark.read.format("binaryFile").load(source_dir).where("length > 0")
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        "path", F.col("_metadata.file_path").alias("file_path"), F.col("modificationTime").alias("modified"),
        F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).alias("extension"))


def file_type(extensions: set[str | None], source_dir: str) -> str:
    """The one type of delimited text that a folder's files have; fails on any other."""
    if len(extensions) != 1 or not extensions <= DELIMITERS.keys():
        found = ", ".join(sorted(e or "no extension" for e in extensions))
        raise ValueError(f"{source_dir} must hold files of one of the types {', '.join(DELIMITERS)}, but has: {found}")
    return next(iter(extensions))


def field_names(line: Column, delimiter: str) -> Column:
    """The names in a header line: without byte-order mark, quotes and line end. A name
    may hold delimiters and doubled quotes, but no line break."""
    bare = F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"\r$", "")
    fields = F.regexp_extract_all(F.concat(F.lit(delimiter), bare), F.lit(_FIELD.format(delimiter)), F.lit(1))
    return F.transform(fields, lambda name: F.replace(F.regexp_replace(name, '^"|"$', ""), F.lit('""'), F.lit('"')))


def header_names(spark: SparkSession, paths: list[str], delimiter: str, fields_above: int, trailing: bool) -> DataFrame:
    """(file_path, names) from the header line of each file.

    It is the first line, or with ``fields_above`` the first line that fills more fields
    than lines above a header do. With ``trailing`` the empty name after a line's last
    delimiter is left out.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(paths).select("value", "_metadata.file_path", place.alias("place"))
    if fields_above:
        lines = lines.where(F.col("value").rlike(f"^(?:[^{delimiter}]*{delimiter}){{{fields_above}}}[^{delimiter}\\r]"))
    first = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("line"))
    names = field_names(F.col("line"), delimiter)
    if trailing:
        names = F.when(F.element_at(names, -1) == "", F.slice(names, 1, F.size(names) - 1)).otherwise(names)
    return first.select("file_path", names.alias("names"))


def read_judged(spark: SparkSession, log: str) -> DataFrame:
    """Files judged so far, from the record at ``log``; empty before the first refresh."""
    try:
        return spark.read.schema(JUDGED).parquet(log)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], JUDGED)


def judge_files(
    spark: SparkSession, source_dir: str, log: str, known: list[list[str]],
    fields_above: int = 0, trailing: bool = False, rebuild: bool = False,
) -> list[str]:
    """Judge the files that are not in ``log`` yet, and return the paths refused just now.

    ``known`` are the layouts that the table takes. Without any, the earliest file's
    header is the layout; in a ``rebuild`` every header is accepted that shares a name
    with the newest file's. Only paths and headers of new files pass through the driver.
    """
    new = listing(spark, source_dir).join(read_judged(spark, log), "file_path", "left_anti").orderBy("modified", "path").collect()
    if not new:
        return []
    delimiter = DELIMITERS[file_type({r["extension"] for r in new}, source_dir)]
    found = header_names(spark, [r["path"] for r in new], delimiter, fields_above, trailing).collect()
    names = {r["file_path"]: list(r["names"]) for r in found}
    own = [names.get(r["file_path"]) for r in new]
    if known:
        accepted = [header in known for header in own]
    elif rebuild:
        accepted = [bool(set(header or ()) & set(own[-1] or ())) for header in own]
    else:
        accepted = [header is not None and header == own[0] for header in own]
    judged = [(r["file_path"], header, fits) for r, header, fits in zip(new, own, accepted)]
    spark.createDataFrame(judged, JUDGED).coalesce(1).write.mode("append").parquet(log)
    return [r["path"] for r, fits in zip(new, accepted) if not fits]


def layouts(spark: SparkSession, log: str) -> tuple[str, list[list[str]]]:
    """The type of the accepted files, and their different headers, the widest first."""
    extension = F.lower(F.substring_index("file_path", ".", -1)).alias("extension")
    found = read_judged(spark, log).where("accepted").select(extension, "names").distinct().collect()
    ordered = sorted((list(r["names"]) for r in found), key=lambda names: (-len(names), names))
    return (found[0]["extension"] if found else "csv"), ordered
