"""Streams fed in pieces, stopped and restarted, end where the batch jobs do."""

import os
import shutil

import pandas as pd
import pytest

from rentgauge.plans import messages, scores
from rentgauge.streaming import runs
from tests.conftest import data_dir

PIECES = 4


def split_table(root, name, dest, pieces=PIECES):
    """Write the table's rows as several files (rows shuffled so copies and late
    records land in different pieces)."""
    import numpy as np
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    order = np.random.default_rng(3).permutation(table.num_rows)
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(pieces):
        path = os.path.join(dest, f"piece-{i}.parquet")
        pq.write_table(table.take(order[i::pieces]), path)
        paths.append(path)
    return folder, paths


def feed(paths, folder, upto):
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def source(tmp_path):
    root = data_dir("odd")
    folder, paths = split_table(root, "score_messages", str(tmp_path / "pieces"))
    return str(tmp_path / "pieces"), folder, paths, root


@pytest.mark.parametrize("job,batch", [
    (runs.profile_stream, messages.property_profile),
    (runs.price_change_alert_stream, messages.price_change_log),
])
def test_restart_matches_batch(spark, source, tmp_path, job, batch):
    stream_root, folder, paths, root = source
    out = str(tmp_path / "out")
    feed(paths, folder, 2)
    job(spark, stream_root, out_dir=out, max_files_per_trigger=1)
    feed(paths, folder, PIECES)
    got = job(spark, stream_root, out_dir=out, max_files_per_trigger=1)
    assert rows(got) == rows(batch(spark, root))


def test_archive_exactly_once(spark, source, tmp_path):
    stream_root, folder, paths, root = source
    out = str(tmp_path / "out")
    feed(paths, folder, 1)
    runs.message_archive_stream(spark, stream_root, out_dir=out)
    feed(paths, folder, PIECES)
    got = runs.message_archive_stream(spark, stream_root, out_dir=out)
    raw = pd.read_parquet(os.path.join(root, "score_messages.parquet"))
    assert got.count() == len(raw.drop_duplicates(["topic", "topic_partition", "msg_offset"]))


def test_dedup_and_rates(spark, source, tmp_path):
    stream_root, folder, paths, root = source
    feed(paths, folder, PIECES)
    raw = pd.read_parquet(os.path.join(root, "score_messages.parquet"))
    dedup = runs.message_dedup_stream(spark, stream_root, out_dir=str(tmp_path / "d"),
                                      max_files_per_trigger=1)
    keyed = raw.assign(k=raw.key.map(bytes), v=raw.value.map(lambda b: None if b is None else bytes(b)))
    want = keyed.groupby(["topic", "k", "v", "msg_ts"], dropna=False).msg_offset.min()
    assert dedup.count() == len(want)
    rates = runs.message_rate_by_window(spark, stream_root, out_dir=str(tmp_path / "r"),
                                        max_files_per_trigger=1).toPandas()
    distinct = raw.drop_duplicates(["topic", "topic_partition", "msg_offset"])
    assert rates.records.sum() == len(distinct)


def test_review_stream(spark, tmp_path):
    root = data_dir("sf0.001")
    dest = str(tmp_path / "reviews")
    folder, paths = split_table(root, "review", dest)
    feed(paths, folder, 2)
    runs.review_score_stream(spark, root, out_dir=str(tmp_path / "o"), review_root=dest)
    feed(paths, folder, PIECES)
    got = runs.review_score_stream(spark, root, out_dir=str(tmp_path / "o"), review_root=dest)
    want = {r.property: r.score for r in scores.review_score(spark, root).collect()}
    have = {r.property: r.score for r in got.collect()}
    assert set(have) == set(want)
    for p in want:
        assert abs(have[p] - want[p]) < 1e-9
