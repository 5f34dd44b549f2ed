"""Files that landed twice are told from others by blocks of line numbers."""

from __future__ import annotations

from epicount.plans import quality
from tests.helpers import REPORT_TEXT_SCHEMA
from tests.test_plans import _formatted


def landed(spark, *files):
    """Report rows of (file, line numbers), all else alike."""
    rows = [(name, n, None, "2020-03-01", "A", "1", "0", None, None) for name, lines in files for n in lines]
    return spark.createDataFrame(rows, REPORT_TEXT_SCHEMA)


def test_only_files_with_a_line_number_twice_are_found(spark):
    reports = landed(spark, ("once", range(1, 200)), ("twice", [*range(1, 130), 128]), ("no-numbers", [None, None]), ("one", [None, 64]))
    found = sorted(r.source_file for r in quality.files_with_repeated_lines(reports).collect())
    assert found == ["no-numbers", "twice"]


def test_rows_of_files_landed_once_are_not_shuffled(spark):
    reports = landed(spark, ("once", range(1, 200)), ("twice", [1, 2, 2]))
    deduplicated = quality.dedupe_relanded_rows(reports)
    assert deduplicated.count() == 201
    single, _ = quality.split_by_repeated_lines(reports)
    assert single.count() == 199
    assert "hashpartitioning(source_file" in _formatted(deduplicated)
    assert "LeftAnti" in _formatted(single) and "SortMergeJoin" not in _formatted(single)


def test_file_quality_counts_lines_and_landings_across_blocks(spark):
    reports = landed(spark, ("once", range(1, 200)), ("thrice", [63, 64, 64, 64, 65]), ("no-numbers", [None, None]))
    got = {r.source_file: (r.n_lines, r.n_bad_lines, r.n_landings) for r in quality.source_file_quality(reports).collect()}
    assert got == {"once": (199, 0, 1), "thrice": (3, 0, 3), "no-numbers": (1, 0, 2)}
