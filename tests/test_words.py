"""Keywords of text files, read from files in parts and from plain ones."""

from __future__ import annotations

import math

from eventide.plans.words import keywords
from eventide.sources.text import read_text_files


def test_keywords_of_text_files(spark, tmp_path):
    # Texts made up for the test: a \r\n file, a file without words, repeated lines, double spaces.
    texts = {"a": "red red  blue\r\nred\r\n", "b": "blue green\nblue green\n", "empty": "\n   \n"}
    for name, text in texts.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "part-0").write_bytes(text.encode())
    got = [tuple(r) for r in keywords(read_text_files(spark, str(tmp_path)), n=2).orderBy("file_name", "rnk").collect()]
    assert [r[:4] for r in got] == [("a", 1, "red", 3), ("a", 2, "blue", 1), ("b", 1, "green", 2), ("b", 2, "blue", 2)]
    assert math.isclose(got[0][4], 3 * math.log(3)) and math.isclose(got[3][4], 2 * math.log(3 / 2))


def test_plain_files_carry_their_path(spark, tmp_path):
    (tmp_path / "one.txt").write_text("x y\n")
    row = read_text_files(spark, str(tmp_path)).first()
    assert row["file_name"].endswith("one.txt") and row["line"] == "x y"
