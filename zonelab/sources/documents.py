"""Read and write JSON documents under the stable file names that maps and later runs expect."""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.functions.labels import quoted
from zonelab.functions.nesting import ordered_list
from zonelab.sources.files import Folder
from zonelab.sources.versions import replace_folder

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def write_documents(
    rows: DataFrame,
    path: str,
    name: str,
    content: str = "struct(*)",
    *,
    replace_all: bool = False,
) -> None:
    """Write one JSON file per row. ``name`` is a SQL expression for its name within ``path``.

    Executors write to a staging folder and each file is then renamed into place, so readers never
    see a partial document. With ``replace_all``, the whole folder is replaced once all are written.
    """
    if replace_all:
        write = partial(write_documents, rows, name=name, content=content)
        return replace_folder(rows.sparkSession, path, write)
    documents = rows.selectExpr(f"{name} AS name", f"{content} AS content").selectExpr(
        "name", "to_json(content, map('ignoreNullFields', 'false')) AS body"
    )
    folder = Folder(rows.sparkSession, path)
    with folder.scratch() as staging_dir:
        documents.write.partitionBy("name").text(
            f"{path}/{staging_dir}", compression="none"
        )
        for partition in folder.entries(staging_dir):
            (file,) = folder.entries(f"{staging_dir}/{partition}")
            target = unquote(partition.removeprefix("name="))
            folder.move(f"{staging_dir}/{partition}/{file}", target, replace=True)


def read_documents(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the named files in a folder as rows of ``doc_path`` and unparsed ``body``."""
    files = spark.read.text([f"{path}/{name}" for name in names], wholetext=True)
    return files.selectExpr("_metadata.file_path AS doc_path", "value AS body")


def parse_json_bodies(documents: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with a ``document`` struct, null unless it is one complete JSON object.

    By default, Spark returns partial results for truncated JSON and ignores anything after the
    first value. To detect both, the body is parsed in an array between two sentinels, which must be
    the only other elements. The sentinel is the body's hash, which the body cannot contain and
    therefore cannot forge.
    """
    sentinel = F.concat(F.lit('{"_seal":"'), "_seal", F.lit('"}'))
    envelope = F.from_json(
        F.concat(
            F.lit('{"parsed":['),
            sentinel,
            F.lit(","),
            "body",
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"parsed array<struct<{schema}, _seal string>>, damage string",
        _STRICT_JSON,
    )
    sentinels_match = "get(parsed, 0)._seal = _seal AND get(parsed, 2)._seal = _seal"
    is_valid = F.expr(f"damage IS NULL AND size(parsed) = 3 AND {sentinels_match}")
    other_columns = [name for name in documents.columns if name != "body"]
    # Use a generator so each row is parsed once, however many downstream filters reference it.
    return (
        documents.withColumn("_seal", F.sha1("body"))
        .select(*other_columns, "_seal", F.inline(F.array(envelope)))
        .select(
            *other_columns,
            F.when(is_valid, F.get("parsed", 1).dropFields("_seal")).alias("document"),
        )
    )


def write_report(rows: DataFrame, path: str, file_name: str, *order_by: str) -> None:
    """Write a small summary as one JSON array of records, sorted ascending by ``order_by``."""
    records = rows.selectExpr(f"{ordered_list('struct(*)', *order_by)} AS records")
    write_documents(records, path, quoted(file_name), "records")
