"""JSON documents whose keys differ from row to row, read into one table per collection.

Nobody has to name the keys: a first pass over the documents gathers those of each
collection, however rare, and every document is then given all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "_id"


def read_documents(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``collection`` and ``documento`` of each line of JSON in the folder of each collection; blank lines are left out."""
    lines = [spark.read.text(folder).select(F.lit(name).alias("collection"), F.col("value").alias("documento"))
             for name, folder in folders.items()]
    return reduce(DataFrame.union, lines, spark.createDataFrame([], "collection string, documento string")).where("trim(documento) <> ''")


def scan_documents(documents: DataFrame) -> DataFrame:
    """``collection``, ``documento_id`` and ``campos`` of each row of ``documents (collection, documento)``.

    ``campos`` maps every key that any document of the collection has, other than ``_id``, to this document's value as
    text, NULL where the document lacks it.  Text stays as it is; other values are their JSON.  An exported object id counts
    as its digits.  Of a key that a document repeats, the first value counts.  A line that holds no JSON object has neither id nor values.
    """
    names = (documents.select("collection", F.explode(F.json_object_keys("documento")).alias("nome")).where(F.col("nome") != ID)
             .distinct().groupBy("collection").agg(F.array_sort(F.collect_list("nome")).alias("nomes")))
    parsed = documents.select("collection", F.from_json("documento", "map<string,string>").alias("valores"))
    own_id = F.try_element_at("valores", F.lit(ID))
    campos = F.map_from_arrays("nomes", F.transform("nomes", lambda n: F.try_element_at("valores", n)))
    # One row for each collection; its list of keys is also in every row of the result.
    return (parsed.join(F.broadcast(names), "collection", "left")
            .select("collection", F.coalesce(F.get_json_object(own_id, "$['$oid']"), own_id).alias("documento_id"),
                    F.coalesce(campos, F.create_map().cast("map<string,string>")).alias("campos")))


def collection_table(scanned: DataFrame, collection: str) -> DataFrame:
    """The documents of one collection with a text column for each key, by name."""
    rows = scanned.where(F.col("collection") == collection)
    first = rows.select(F.map_keys("campos")).first()
    return rows.select("documento_id", *(F.col("campos")[name].alias(name) for name in (first[0] if first else [])))
