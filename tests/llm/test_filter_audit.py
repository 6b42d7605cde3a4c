"""The audit equals running all filters in every order."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from farelake.llm import filter_audit as audit

DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def _documents() -> list[tuple]:
    pick, rows = random.Random(4), []
    for i in range(150):
        words = ["".join(pick.choices("abcXY", (8, 8, 8, pick.randint(0, 4), 1), k=3)) for _ in range(pick.randint(30, 90))]
        words += pick.choices(["#", "le", "\n\x0b"], k=pick.randint(0, 30)) if i % 2 else []
        rows.append((i, " ".join(words), ("a", "b", None)[i % 3], "x", 0))
    copies = [(200 + i, rows[i % 5][1], "b", None, None) for i in range(80)]
    odd = [(None, rows[0][1], "a", None, 0), (None, "new", "a", None, 0), (None, "new", "a", None, 0), (300, None, "", None, 0), (301, "", "a", None, 0), (302, "é " * 100000, "a", None, 0)]
    return [*rows, *copies, *odd, rows[7]]


def _labels() -> list[tuple]:
    return [(i, i % 2, int(i % 5 == 0)) for i in range(0, 300, 3)] + [(None, 1, 1), (3, None, None), (6, 1, None)]


def _expected() -> dict[tuple, tuple]:
    docs = [(2**63 - 1 if i is None else i, t or "", s or "") for i, t, s, *_ in _documents()]
    first: dict[str, int] = {}
    for i, text, _ in docs:
        first[text] = min(i, first.get(text, i))
    good, toxic = ({r[0] for r in _labels() if r[column] == 1} for column in (1, 2))
    failed: dict[str, list] = {}
    for i, text, source in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), i > first[text],
        )
        failed.setdefault(source, []).append((i, {f for f, c in zip("ABCDE", checks) if c}))
    steps, shapley = {}, {}
    for part, order in itertools.product(failed, itertools.permutations("ABCDE")):
        left = failed[part]
        for step, f in enumerate(order):
            gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
            shapley[part, f] = shapley.get((part, f), 0) + len(gone)
            steps[part, "".join(order), step + 1] = f, (
                len(left), len(gone), sum(f in r[1] for r in failed[part]) - len(gone), sum(r[1] == {f} for r in failed[part]),
                sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone),
            )
    return {key: (*counts, shapley[key[0], f]) for key, (f, counts) in steps.items()}


def test_audit_equals_running_every_order(spark):
    docs, labels = spark.createDataFrame(_documents(), DOCS).repartition(3), spark.createDataFrame(_labels(), LABELS)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit.audit_filters(docs, labels).collect()}
    assert found == _expected()
    assert audit.audit_filters(docs.limit(0), labels).count() == 0


def test_a_crowded_filter_changes_no_result(spark, monkeypatch):
    docs = spark.createDataFrame(_documents(), DOCS)
    whole = sorted(audit.failed_filters(docs).collect())
    monkeypatch.setattr(audit, "BLOCK_BITS", 3)
    monkeypatch.setattr(audit, "MAX_BLOCKS", 1)
    assert sorted(audit.failed_filters(docs).collect()) == whole


def test_most_single_texts_are_cleared(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.greatest("id", F.lit(100))).alias("text"), F.lit("s").alias("source"))
    texts, blocks = audit._texts(docs), audit.block_count(20000)
    checked = audit.with_possible_repeats(texts, audit.repeat_filter(texts, blocks), blocks)
    assert checked.filter("doc_id <= 100 AND NOT may_repeat").count() == 0
    assert checked.filter("doc_id > 100 AND may_repeat").count() < 400
