"""Readers and writers on small invented files in fresh folders."""

import os
import tempfile

import pytest
from vigie.sources.posts import read_posts_csv
from vigie.sources.tables import stored, temporary_tables


def fresh():
    return tempfile.mkdtemp(prefix="vigie-test-")


def test_headerless_corpus_csv_with_doubled_quotes(spark):
    folder = fresh()
    # Invented corpus lines: doubled quotes and a comma inside the text, an empty field.
    with open(os.path.join(folder, "posts.csv"), "w", encoding="utf-8") as fh:
        fh.write('"4","11","Sun Apr 06 00:01:31 PDT 2025","NO_QUERY","ana","say ""hi"", friend"\n')
        fh.write('"0","12","d","NO_QUERY","bob",""\n')
    rows = sorted(read_posts_csv(spark, folder).collect(), key=lambda r: r["tweet_id"])
    assert rows[0]["sentiment"] == 4 and rows[0]["text"] == 'say "hi", friend'
    assert rows[1]["sentiment"] == 0 and rows[1]["user"] == "bob"


def test_temporary_tables_are_emptied_but_for_lasting_ones(spark):
    folders = []

    def store(n: int, **how: bool) -> None:
        folders.append(os.path.dirname(stored(spark.range(n), "tests/temporary", **how).inputFiles()[0]))

    def rows() -> list[int]:
        return [spark.read.parquet(folder).count() for folder in folders]

    with temporary_tables(spark):
        store(1)
        with temporary_tables(spark):
            store(2)
            store(3, lasting=True)
        assert rows() == [1, 0, 3]
        store(4, lasting=True)
    store(5)
    assert rows() == [0, 0, 0, 4, 5]
