import random
import re

import pytest
from pyspark.sql import functions as F

from lakebatch.llm import jaccard_join
from lakebatch.llm.jaccard_join import keep_one_per_group, near_copy_groups


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute_force(rows):
    """(set size, smallest linked id) per row, from comparing every pair."""
    sets = [_shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label[find(i)] = find(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            smallest[find(i)] = min(smallest.get(find(i), key), key)
    return sorted(((key, len(sets[i]), smallest.get(find(i))) for i, (key, _) in enumerate(rows)), key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: clouds of edited copies, a passage quoted by many, exact copies, odd rows."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdeéñ", k=4))
    texts = []
    passage = [word() for _ in range(12)]
    for _ in range(6):
        base = [word() for _ in range(draw.choice([8, 40, 90]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(20)] + passage) for _ in range(15)]
    texts += ["one two", "ONE\ttwo", "one two three", "", " \n ", None, None, texts[0], texts[0].upper(), "x" * 50000]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(None, texts[1]), (3, texts[3]), (3, "another text under a used id"), (None, None)]


def test_groups_match_comparing_every_pair(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = near_copy_groups(df.repartition(5)).select("id", "n_shingles", "component_id").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_force(rows)


def test_splitting_large_cells_loses_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_ROWS", 4)
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 2)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copy_groups(df).select("id", "n_shingles", "component_id").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_force(rows)


def test_one_row_of_each_group_stays(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("grp", F.lit(1))
    kept = keep_one_per_group(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.where("trim(text) != '' and text != ' \n '").collect()]
    assert len(ids) == near_copy_groups(df).where("grp is not null").select("grp").distinct().count()
    assert kept.where("text is null").count() == 3


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_cloud_is_settled_around_its_pivot(spark, monkeypatch):
    """Made-up copies of one text with a changed word each, and a few texts further away."""
    monkeypatch.setattr(jaccard_join, "CELL_ROWS", 128)
    draw = random.Random(17)
    base = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(120)]
    rows = []
    for i in range(1000):
        copy = list(base)
        for _ in range(1 if i % 50 else 4):
            copy[draw.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(copy)))
    compared = []
    split = jaccard_join._split_cells

    def count(*args):
        groups, links = split(*args)
        compared.append(groups.count())
        return groups, links

    monkeypatch.setattr(jaccard_join, "_split_cells", count)
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("id", "n_shingles", "component_id").collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_force(rows)
    assert compared[0] < 2 * len(rows)
