"""The sentiment log CSV export reads back exactly, whatever the text holds."""
import datetime as dt
import os
import tempfile

from adega.plans import sentiment


def test_export_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    t = dt.datetime(2024, 5, 1, 12, 30, 15, 123456)
    # Made-up log rows: outer spaces, quotes, commas, new lines and accents in the text.
    rows = [(1, 2, "  vinho bom  ", t, "m", "POSITIVO", 0.75, t),
            (2, 1, 'disse "ótimo", e\nvoltou', t, "m", "NEUTRO", 0.0, t),
            (3, 7, "", None, "m", "NEGATIVO", 0.5, t)]
    log = spark.createDataFrame(rows, sentiment.EXPORT_SCHEMA)
    assert sentiment.export_csv(log, folder) == 3
    back = sentiment.read_export(spark, folder)
    assert sorted(back.collect()) == sorted(log.collect())
