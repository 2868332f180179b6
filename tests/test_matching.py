"""Pairs of nearly equal names, against all pairs compared in Python."""

import random

import pytest

from tierline.plans import matching


def invented_names(count):
    """Names made up for the test from four letters, so that most share letter groups but few are alike."""
    letters = random.Random(3)
    some = ["".join(letters.choices("abcd", k=letters.randint(9, 16))) for _ in range(count)]
    return sorted({*some, *[n[:-1] + "é" for n in some[:40]], "a", "ab", "aaaa", "aaaaa", "abcabc"})


def alike(names, percent):
    groups = {n: {n[i:i + 3] for i in range(max(len(n) - 2, 1))} for n in names}
    share = lambda a, b: len(groups[a] & groups[b]) / len(groups[a] | groups[b])
    return {(a, b, share(a, b)) for a in names for b in names if a < b and share(a, b) * 100 >= percent}


def shuffled_rows(node):
    """The most rows that one shuffle of an executed plan wrote."""
    kind = node.getClass().getSimpleName()
    below = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else [
        node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return max([own, *map(shuffled_rows, below)])


@pytest.mark.parametrize("percent", [35, 60, 85])
@pytest.mark.parametrize("share", [5_000, 7])
def test_similar_names_equal_all_pairs(spark, monkeypatch, percent, share):
    monkeypatch.setattr(matching, "SHARE", share)
    names = invented_names(150)
    got = matching.similar_names(spark.createDataFrame([(n,) for n in names], "name STRING"), percent).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == alike(names, percent)


def test_only_similar_names_are_written_out(spark):
    names = invented_names(400)
    pairs = matching.similar_names(spark.createDataFrame([(n,) for n in names], "name STRING"))
    assert len(pairs.collect()) == len(alike(names, 60))
    assert shuffled_rows(pairs._jdf.queryExecution().executedPlan()) < 20 * len(names)
