"""Erasing customers who have been inactive since a given day from every stored table.

Their accounts leave the master and user tables; their sales, comments and feedback stay, as
those of the unknown user.  The people to erase are written down before anything is changed, and tables are
replaced one by one, each in one step: a run that was stopped is finished by the next, which changes only what is
left, and no reader sees a half-rewritten table.  The files of earlier snapshots stay until the storage's own
retention removes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.text import normalize_spaces
from adega.operators.keys import spread_lookup
from adega.plans.chain import UNKNOWN_USER
from adega.plans.customers import duplicate_customers
from adega.plans.gold import user_key_map
from adega.warehouse import Warehouse

ERASED = "apagados"
#: Tables with a user's id, as a number or as a landed cell, and the column that tells rows apart.
BY_ID = {"venda": "bronze_id", "file_csv_comentarios": "bronze_id", "venda_rejeitada": "bronze_id", "file_csv_comentarios_rejeitado": "bronze_id",
         "sentimento": "origin_id", "bronze_vendas": "_id", "bronze_comentarios": "_id"}
#: Facts by the key of a user's member, and the column that tells them apart.
FACTS = {"ft_vendas": "bronze_id", "ft_sentimento": "origin_id"}
#: Tables with a row per user, which goes.
PER_USER = ["feature_utilizador", "utilizador_segmento"]


def plain_email(c: str = "email") -> Column:
    """An address as accounts are compared by it: without case and extra white space; NULL if empty."""
    return F.nullif(normalize_spaces(F.lower(c)), F.lit(""))


def _meant_id(c: str) -> Column:
    """The user that a number or a landed cell such as ' 7.0' means, also where a load would reject the cell."""
    number = F.trim(F.col(c).cast("string")).try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def inactive_accounts(users: DataFrame, sales: DataFrame, comments: DataFrame, feedback: DataFrame, cut: dt.date) -> DataFrame:
    """``utilizador_id`` and ``email`` of every account of the people with no sale, comment or feedback from ``cut`` on.

    A person is all accounts that :func:`duplicate_customers` joins.  The unknown user stays.
    """
    people = duplicate_customers(users).select("utilizador_id", "pessoa_id")
    accounts = users.select("utilizador_id", plain_email().alias("email")).join(people.hint("shuffle_hash"), "utilizador_id")
    late = F.col("datahora") >= F.lit(cut)
    by_id = sales.where(late).select("utilizador_id").union(comments.where(late).select("utilizador_id")).distinct()
    by_email = feedback.where(late).select(plain_email().alias("email")).distinct()
    active = (accounts.join(by_id.hint("shuffle_hash"), "utilizador_id", "left_semi").select("pessoa_id")
              .union(accounts.join(by_email.hint("shuffle_hash"), "email", "left_semi").select("pessoa_id")).distinct())
    return (accounts.join(active.hint("shuffle_hash"), "pessoa_id", "left_anti").where(F.col("utilizador_id") != UNKNOWN_USER)
            .select("utilizador_id", "email"))


def _replace_changed(wh: Warehouse, name: str, rows: DataFrame, changed: Column, partition_by: list[str] | None = None) -> int:
    """Replace a table by ``rows`` where any of them is ``changed``; returns how many are."""
    marked = rows.withColumn("_changed", changed)
    n = marked.where("_changed").count()
    if n:
        wh.replace(marked.select(wh.read(name).columns), name, partition_by)
    return n


def _drop_rows(wh: Warehouse, name: str, gone: DataFrame, key: str) -> int:
    """Replace a table by its rows whose ``key`` is not in ``gone``, where any is; returns how many are."""
    rows = wh.read(name)
    n = rows.join(gone, key, "left_semi").count()
    if n:
        wh.replace(rows.join(gone, key, "left_anti").select(rows.columns), name)
    return n


def _erase_members(wh: Warehouse, gone: DataFrame) -> dict[str, int]:
    """Give the facts of erased users to the unknown user's member, then drop their members."""
    keys = user_key_map(wh, wh.read("utilizador"))
    unknown = keys.where(F.col("utilizador_id") == UNKNOWN_USER).first()
    members = keys.join(gone, "utilizador_id", "left_semi").where("utilizador_key is not null").select("utilizador_key").distinct().checkpoint()
    changed = {}
    for name, row_id in FACTS.items():
        if wh.exists(name):
            found = spread_lookup(wh.read(name), members.withColumn("_gone", F.lit(True)), "utilizador_key", row_id)
            key = F.when(F.col("_gone"), F.lit(unknown and unknown["utilizador_key"]).cast("long")).otherwise(F.col("utilizador_key"))
            changed[name] = _replace_changed(wh, name, found.withColumn("utilizador_key", key), F.coalesce("_gone", F.lit(False)), ["ano"])
    return changed | {name: _drop_rows(wh, name, members, "utilizador_key") for name in ("dim_segmentacao", "dim_utilizador") if wh.exists(name)}


def erase_inactive(wh: Warehouse, cut: dt.date) -> dict[str, int]:
    """Erase the people inactive since ``cut`` from the tables of ``wh``; returns the rows deleted or changed in each."""
    if not wh.exists(ERASED) or wh.read(ERASED).isEmpty():
        users = wh.read("utilizador")
        gone = inactive_accounts(users, wh.read("venda"), wh.read("file_csv_comentarios"), wh.read("website_feedback"), cut)
        wh.replace(gone, ERASED)
    gone = wh.read(ERASED)
    ids = gone.select(F.col("utilizador_id").alias("_id_gone"), F.lit(True).alias("_gone"))
    emails = gone.where("email is not null").select(F.col("email").alias("_email"), F.lit(True).alias("_gone")).distinct()
    changed = {}
    for name, row_id in BY_ID.items():
        if wh.exists(name):
            rows = wh.read(name)
            found = spread_lookup(rows.withColumn("_id_gone", _meant_id("utilizador_id")), ids, "_id_gone", row_id)
            unknown = F.lit(UNKNOWN_USER).cast(rows.schema["utilizador_id"].dataType)
            user = F.when(F.col("_gone"), unknown).otherwise(F.col("utilizador_id"))
            changed[name] = _replace_changed(wh, name, found.withColumn("utilizador_id", user), F.coalesce("_gone", F.lit(False)))
    if wh.exists("website_feedback"):
        found = spread_lookup(wh.read("website_feedback").withColumn("_email", plain_email()), emails, "_email", "object_id")
        email = F.when(F.col("_gone"), F.lit("")).otherwise(F.col("email"))
        changed["website_feedback"] = _replace_changed(wh, "website_feedback", found.withColumn("email", email), F.coalesce("_gone", F.lit(False)))
    if wh.exists("dim_utilizador"):
        changed |= _erase_members(wh, gone)
    # The accounts themselves go last, as members are found by them.
    changed |= {name: _drop_rows(wh, name, gone, "utilizador_id") for name in [*PER_USER, "utilizador"] if wh.exists(name)}
    wh.replace(gone.limit(0), ERASED)
    return changed
