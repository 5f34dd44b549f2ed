"""Archives, vectors and chat windows on small rows."""

from __future__ import annotations

import base64
import hashlib
import random
from datetime import datetime, timezone

import numpy as np
import pytest

from epicount.llm import chat, vectors, warc


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(3, "http://a/\r\nx", "<p>é\r\n\r\nWARC/1.1</p>", "h"), (1, None, "same", ""), (2, "u", "same", ""), (2, "u", "same", "")]
    pages += [(5, "u", None, ""), (4, "u", "", ""), (None, "u", "same", ""), (None, "u", "lone", ""), (None, "v", "lone", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, header string")
    path = str(tmp_path / "archive")
    warc.write_archive(spark, table, path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    records = warc.read_archive(spark, path)
    rows = records.withColumn("kind", warc.header_field("WARC-Type")).withColumn("to", warc.header_field("WARC-Refers-To")).collect()
    got = sorted((r.page_id or 0, bytes(r.payload).decode(), r.kind, r.to) for r in rows)
    assert got == sorted([
        (1, "same", "response", None), (2, "same", "revisit", "<urn:page:1>"), (2, "same", "revisit", "<urn:page:1>"),
        (3, pages[0][2], "response", None), (4, "", "response", None), (5, "", "revisit", "<urn:page:4>"),
        (0, "same", "revisit", "<urn:page:1>"), (0, "lone", "response", None), (0, "lone", "response", None),
    ], key=lambda r: (r[0], r[1], r[2]))
    sha1 = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert any(f"WARC-Payload-Digest: sha1:{sha1}\r\n" in r.header for r in rows)


def test_warc_files_hold_whole_records(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "a\r\n\r\nb"), (2, "u", "a\r\n\r\nb")], "page_id long, url string, html string")
    warc.write_archive(spark, table, str(tmp_path / "archive"))
    warc.write_warc_files(warc.read_archive(spark, str(tmp_path / "archive")).coalesce(1), str(tmp_path / "files"))
    data = b"".join(p.read_bytes() for p in (tmp_path / "files").glob("part-*"))
    lengths = []
    while data:
        header, data = data.split(b"\r\n\r\n", 1)
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1\r\n") and data[length : length + 4] == b"\r\n\r\n"
        lengths.append(length)
        data = data[length + 4 :]
    assert sorted(lengths) == [0, 6]


def test_every_record_has_a_date(spark, tmp_path):
    archived_at = datetime(2024, 2, 29, 23, 5, 9, tzinfo=timezone.utc)
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "b")], "page_id long, url string, html string")
    seconds = "case page_id when 1 then -1 when 2 then 1710054000 end"
    fetched = pages.selectExpr("*", f"timestamp_seconds({seconds}) fetched_at")
    for name, table, dates in (
        ("plain", pages, ["2024-02-29T23:05:09Z"] * 3),
        ("fetched", fetched, ["1969-12-31T23:59:59Z", "2024-03-10T07:00:00Z", "2024-02-29T23:05:09Z"]),
    ):
        warc.write_archive(spark, table, str(tmp_path / name), archived_at=archived_at)
        records = warc.read_archive(spark, str(tmp_path / name)).orderBy("page_id")
        assert [r[0] for r in records.select(warc.header_field("WARC-Date")).collect()] == dates


def test_damaged_payloads_are_refused(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark, spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), path)
    bad = spark.read.parquet(f"{path}/payloads").selectExpr("address", "cast('y' as binary) payload")
    bad.write.parquet(f"{tmp_path}/other/payloads")
    spark.read.parquet(f"{path}/records").write.parquet(f"{tmp_path}/other/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/other").collect()


def links_by_hand(rows: list[tuple], least: float) -> list[tuple]:
    """Links and components when all vectors of a label are compared."""
    fine = [e is not None and None not in e and np.isfinite(e).all() and any(e) and la is not None for _, e, la, _ in rows]
    width = max(len(e) for _, e, _, _ in rows if e)
    near = np.zeros((len(rows), len(rows)), bool)
    unit = [np.pad(np.array(e, "f8"), (0, width - len(e))) / np.linalg.norm(e) if f else None for (_, e, _, _), f in zip(rows, fine)]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            near[i, j] = i != j and fine[i] and fine[j] and a[2] == b[2] and unit[i] @ unit[j] >= least
    first = np.array([r[0] for r in rows])
    for _ in rows:
        first = np.array([min([first[i], *first[near[i]]]) for i in range(len(rows))])
    return sorted((r[0], int(n), int(c), r[0] == c) for r, n, c in zip(rows, near.sum(1), first))


@pytest.mark.parametrize("recall", [0.9999, 1.0])
def test_links_equal_comparing_all_vectors(spark, monkeypatch, recall):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2):
        centres = rng.standard_normal((40, 16))
        for i in range(200):
            rows.append((len(rows), (centres[min(i % 60, 39)] + 0.06 * rng.standard_normal(16)).tolist(), label, "x"))
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0], [2.0, 0.0]]
    rows += [(len(rows) + i, e, 1, "x") for i, e in enumerate(odd)]
    rows += [(len(rows), rows[0][1], None, "x"), (len(rows) + 1, rows[0][1], 1, "x"), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    got = vectors.near_vectors(spark, table, recall=recall).collect()
    assert sorted(tuple(r) for r in got) == links_by_hand(rows, 0.98)


def test_visits_go_from_the_nearest_cell_on():
    index = vectors.MultiIndex((np.zeros((3, 1)), np.zeros((4, 1))), reach=5.0)
    first, second = np.array([2.0, 0.0, 4.0]), np.array([0.5, 0.0, 3.0, 9.0])
    order = list(index.visits(first, second))
    cost = [first[c // 4] + second[c % 4] for c in order]
    assert cost == sorted(cost) and len(set(order)) == len(order)
    assert set(order) == {i * 4 + j for i in range(3) for j in range(4) if first[i] + second[j] <= 5}


def test_windows_give_back_every_turn_once(spark):
    rng = random.Random(6)
    # Made-up turns that hold control strings, plain and already defused.
    parts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|>", "[\\/INST]", "<", "|", "word", "é", "\n", "\\"]
    turns = []
    for conv in range(12):
        for turn in range(rng.choice([1, 3, 40])):
            role = "system" if not turn and conv % 2 else ("user", "assistant")[turn % 2]
            turns.append((conv, turn, role, " ".join(rng.choices(parts, k=rng.randrange(30))), "x"))
    turns += [(50, 0, None, None, ""), (50, 0, "assistant", "", ""), (50, 0, "assistant", "b", ""), (None, None, "assistant", "n", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, window string")
    windows = chat.windows(table, fresh=240, history=75)
    rows = windows.collect()
    assert max(r.window for r in rows) > 3 and max(r.n_repeated for r in rows) > 1
    assert all(r.text.startswith("<|turn|>system") for r in rows if r.conv_id in (1, 3, 5, 7, 9, 11))
    for r in chat.read_back(windows).collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        assert r.n_turns == len(own)
        assert r.turns == "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert r.loss == "".join(t[3] for t in own if t[2] == "assistant")


def test_windows_keep_their_budget(spark):
    # Made-up turns: twelve long ones; many short ones after a system turn; one
    # over the budget between short ones; text without blanks.
    sizes = {1: [600] * 12, 2: [30] + [5, 90, 200, 40] * 20, 3: [50, 50, 2000, 50, 1270], 4: [300] * 12}
    turns = [
        (conv, i, "system" if conv == 2 and not i else ("user", "assistant")[i % 2], ("字" if conv == 4 else f"w{i} ") * n, n + 1)
        for conv, of in sizes.items() for i, n in enumerate(of)
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, n_tokens int")
    got: dict[int, list] = {}
    for r in chat.windows(table).orderBy("conv_id", "window").collect():
        parts = r.text.split("<|turn|>")[1:]
        lengths = [(p.count("字") or p.count(" ")) + 4 for p in parts]
        assert sum(lengths) <= 1280 or len(parts) == 1
        assert sum(n for n, p in zip(lengths[: r.n_repeated], parts) if not p.startswith("system")) <= 256
        got.setdefault(r.conv_id, []).append((len(parts), r.n_repeated))
    assert got[1] == [(2, 0)] * 6
    assert all(repeated > 1 for _, repeated in got[2][1:])
    assert got[3] == [(2, 0), (1, 0), (1, 0), (1, 0)]
    assert got[4] == [(4, 0)] * 3


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(spark, none).isEmpty()
    assert chat.windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
    warc.write_archive(spark, spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_archive(spark, str(tmp_path / "a")).isEmpty()
