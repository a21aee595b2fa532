"""Profiling folders of ordinary text files."""

from __future__ import annotations

from pathlib import Path

from lexiscope.plans import profiles


def test_profiles_plain_files_whatever_their_names_and_line_breaks(spark, scratch_dir):
    folder = Path(scratch_dir, "my books")
    Path(folder, "more").mkdir(parents=True)
    # Made-up texts: one text with each kind of line break, a byte-order mark, and an empty file.
    Path(folder, "lf.txt").write_bytes(b"crimson lantern\nlantern harbour")
    Path(folder, "cr+lf é.txt").write_bytes("\ufeffcrimson lantern\r\nlantern harbour\r\n".encode())
    Path(folder, "more/lf.txt").write_bytes(b"crimson lantern\rlantern harbour\r")
    Path(folder, "empty.txt").write_bytes(b"")
    rows = sorted(profiles.text_folder_profile(spark, str(folder)).collect())
    assert [r.file_name for r in rows] == ["cr+lf é.txt", "lf.txt", "lf.txt"]
    assert {(r.total_words, r.vocabulary_size, r.small_words, r.medium_words) for r in rows} == {(4, 3, 0, 4)}
    assert len({tuple(r)[1:] for r in rows}) == 1
    assert profiles.text_folder_profile(spark, str(folder / "lf.txt")).count() == 1


def test_words_are_counted_once_and_without_long_paths(spark, scratch_dir):
    Path(scratch_dir, "a.txt").write_text("crimson lantern")
    plan = profiles.text_folder_profile(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and not any("file_path" in line for line in shuffles)
