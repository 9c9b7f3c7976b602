"""Tables that are replaced while others read them."""

from __future__ import annotations

import pytest

from sales_signals.operators import prepare
from sales_signals.plans import rollout
from sales_signals.sources import sinks, tables, versions


def test_readers_find_a_whole_table_at_any_time(spark, tmp_path):
    folder = str(tmp_path)
    assert versions.current(spark, folder) is None
    versions.publish(spark, folder, lambda path: spark.range(3).write.parquet(path), made="first")
    reading = spark.read.parquet(versions.current(spark, folder)["path"])

    def fails(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        versions.publish(spark, folder, fails)
    assert versions.current(spark, folder)["made"] == "first"
    versions.publish(spark, folder, lambda path: spark.range(5).write.parquet(path), made="second")
    assert reading.count() == 3
    assert spark.read.parquet(versions.current(spark, folder)["path"]).count() == 5


def test_a_new_lexicon_reaches_every_line(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path)
    lines, posts, lexicon = tables.read_folder(spark, small_dir)
    old = prepare.enrich(lines, posts, lexicon.where("lang = 'en'"))
    new = prepare.enrich(lines, posts, lexicon)
    versions.publish(spark, folder, lambda path: sinks.write_table(old, path))

    def fails(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_table", fails)
        with pytest.raises(RuntimeError):
            rollout.roll_out_lexicon(spark, folder, posts, lexicon)
    table = spark.read.parquet(versions.current(spark, folder)["path"])
    assert table.exceptAll(old).isEmpty() and old.exceptAll(table).isEmpty()

    runs = [sorted(map(tuple, rollout.roll_out_lexicon(spark, folder, posts, lexicon).collect())) for _ in range(2)]
    table = spark.read.parquet(versions.current(spark, folder)["path"])
    assert table.exceptAll(new).isEmpty() and new.exceptAll(table).isEmpty()
    assert runs[0] == runs[1] and sum(r[1] for r in runs[0]) == old.count()
    before = {r["date"]: r["sentiment"] for r in old.select("date", "sentiment").distinct().collect()}
    after = {r["date"]: r["sentiment"] for r in new.select("date", "sentiment").distinct().collect()}
    assert {r[0]: r[2:] for r in runs[0]} == {d: (before[d], after[d]) for d in before}
    assert before != after
