"""The corpus operators on small tables against plain versions, with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import (
    decontamination, exact_dedup, main_text, mixing, near_dedup, personal_data, quality, repeated_passages, toxicity, url_filter,
)
from farelake.llm.suffix_array import suffix_array

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank int"


def _words(seed: int, count: int) -> str:
    """Made-up prose for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(count))


def _documents() -> list[tuple]:
    base = _words(1, 120)
    edited = base.split()
    edited[60] = "changed"
    texts = {
        0: base, 1: " ".join(edited), 2: base.replace(" ", "\n") + " ", 3: None, 4: "", 5: " \n", 6: "two words",
        7: "Two  WORDS", 8: _words(2, 4000), 9: "le " * 300, 10: base[:300] + " " + _words(3, 50), 11: _words(4, 90),
    }
    rows = [(i, t, None, ("b", "a", None)[i % 3], None, 1) for i, t in texts.items()]
    return [*rows, rows[11]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_keep_the_longest_text(docs, none):
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found[0]["keep_id"] == found[2]["keep_id"] == 2
    assert {found[i]["keep_id"] for i in (3, 4, 5)} == {5} and found[4]["group_size"] == 3
    assert found[6]["kept"] and found[7]["kept"] and found[11]["group_size"] == 2
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5, 6, 7, 8, 9, 10, 11]
    assert exact_dedup.exact_duplicates(none).count() == 0


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Chains of edited copies: each is close to the one before, the ends are not."""
    pick, texts = random.Random(5), []
    for family in range(6):
        words = _words(100 + family, 150).split()
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(pick.randint(0, 4)):
                words[pick.randrange(len(words))] = f"edit{pick.randint(0, 10**9)}"
    sets, lowest = [_shingles(t) for t in texts], list(range(len(texts)))
    links = [
        (i, j) for j in range(len(texts)) for i in range(j)
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    for _ in texts:
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(rows).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == lowest
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_are_one_component(docs, none):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert {found[i]["component_id"] for i in (0, 1, 2)} == {0}
    assert found[7]["component_id"] == 6 and found[6]["n_shingles"] == 1
    assert [found[i]["n_shingles"] for i in (3, 4, 5, 9)] == [0, 0, 0, 1]
    assert all(found[i]["kept"] for i in (3, 4, 5, 8, 9, 10, 11))
    assert near_dedup.near_duplicates(none).count() == 0


def test_repeated_passages_match_a_plain_search(docs, none):
    seen, expected = set(), {}
    for doc_id, text in sorted({r[0]: r[1] for r in _documents()}.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc_id] = (int(gone.sum()), hashlib.sha256(kept).hexdigest())
    rows = repeated_passages.without_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in rows} == expected and len(rows) == 13
    assert repeated_passages.without_repeated_passages(none).count() == 0


def test_a_passage_in_many_different_texts_is_divided(spark):
    shared = _words(1, 100)[:400]
    rows = [(i, f"{_words(i + 10, 40)[:150]}{shared}{_words(i + 20000, 40)[:150]}", None, None, None, 1) for i in range(9000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    compared = repeated_passages.compared_runs(docs, "doc_id", "text", None, False)
    assert compared.filter("key IS NOT NULL AND doc_id IS NOT NULL").groupBy("key").agg(
        F.sum(F.col("stop") - F.col("start")).alias("size")
    ).filter(F.col("size") > repeated_passages.SHARD_BYTES).count() > 0
    pieces = repeated_passages.differing_pieces(compared, docs.select("doc_id", "text"), False)
    largest = pieces.groupBy("key").agg(F.sum(F.coalesce(F.length("piece"), F.lit(100))).alias("size")).agg(F.max("size")).first()[0]
    assert largest <= repeated_passages.SHARD_BYTES
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_passages.without_repeated_passages(docs).collect()}
    # A text may share a few more letters with an earlier one on either side.
    assert removed[0] == 0 and all(400 <= removed[i] < 415 for i in range(1, 9000))


@pytest.mark.parametrize("letters", ["ab", "abcde "])
def test_suffix_array_sorts_all_suffixes(letters):
    pick = random.Random(5)
    for size in (1, 2, 7, 500):
        text = "".join(pick.choice(letters) for _ in range(size))
        text += text[: size // 2] * 3 + "aaaa"
        order = suffix_array(np.frombuffer(text.encode(), np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_mix_meets_its_targets(spark, none):
    rows = [(i, "w " * (i % 40), None, ("a", "b", "c", None)[i % 4 if i % 3 else 0], None, 1) for i in range(2000)]
    mixed = mixing.mixed_sizes(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("copies"),
    ).collect()
    assert sum(r["target"] for r in mixed) == pytest.approx(sum(r["size"] for r in mixed))
    for r in mixed:
        assert r["target"] <= 3 * r["size"] and r["copies"] <= 3
        assert abs(r["taken"] - r["target"]) <= 1
    assert mixing.mixed_sizes(none).count() == 0


def test_personal_data_by_format_and_by_context(spark, none):
    # All numbers and addresses are made up for the test.
    texts = ["é write to a.b@c.example.org. or +1 (965) 555-9455, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.25", None, ""]
    texts += [f"x{i} reach me +1555010{i:04d}" for i in range(12)] + ["x99 reach me 555-0199"]
    rows = [(i, t, None, None, None, 1) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [texts[0][s["start"] : s["stop"]] for s in found[0]["base"]] == [
        "a.b@c.example.org", "+1 (965) 555-9455", "4111 1111 1111 1111", "10.0.0.25",
    ]
    assert found[1]["spans"] == found[2]["spans"] == []
    assert [(s["kind"], s["value"]) for s in found[15]["spans"]] == [(3, "555-0199")] and found[15]["base"] == []
    assert personal_data.personal_data(none).count() == 0


def test_numbers_with_blanks_teach_their_context(spark):
    # All numbers are made up for the test.
    texts = [f"x{i} reach me +1 (965) 555-{i:04d}" for i in range(12)]
    texts += ["reach me 555-0199", "or reach me (017) 555 0198.", "in 2019 they reach me 555-0197 daily", "on 10.0.0.25 reach me 555-0196"]
    rows = [(i, t, None, None, None, 1) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    new = [[texts[i][s["start"] : s["stop"]] for s in found[i]["spans"] if s not in found[i]["base"]] for i in range(16)]
    assert new == [[]] * 12 + [["555-0199"], ["(017) 555 0198"], ["555-0197"], ["555-0196"]]


def test_fixed_formats_equal_a_plain_search(spark):
    """Texts of random pieces of made-up addresses and numbers, without an identifier known by context."""
    ascii_re = lambda pattern: re.compile(pattern, re.ASCII)
    formats = {
        0: ascii_re(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), 1: ascii_re(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        2: ascii_re(r"[0-9]([\x20-]?[0-9])+"), 3: ascii_re(r"\+[0-9][\x20().0-9-]+[0-9]"),
    }

    def valid(kind: int, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == 2:
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return all(int(n) < 256 for n in value.split(".")) if kind == 1 else kind == 0 or 9 <= len(digits) <= 15

    pick = random.Random(9)
    pieces = ["a@b", ".c", "@", "4111 1111 1111 1111", "4111-1111", "+1 ", "(965) ", "555", "10.0.0.2", ".25", "7", " ", " ", "\n", "é", "x-", "-", "+"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 14))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(s["start"], s["kind"], s["stop"]) for s in r["base"]] for r in personal_data.personal_data(rows).collect()}
    for i, text in enumerate(texts):
        assert found[i] == sorted((m.start(), kind, m.end()) for kind, f in formats.items() for m in f.finditer(text) if valid(kind, m[0])), text


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # All numbers and addresses are made up for the test.
    rows = [(1, "a@b.org, c@d.org, 10.0.0.2"), (2, "4111 1111 1111 1111"), (3, "+1 (965) 555-9455 or 10.0.0.3 or 10.0.0.4"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = personal_data.personal_data_job(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, counts.collect())) == [(1, 2, 1, 0, 0), (2, 0, 0, 1, 0), (3, 0, 2, 0, 1), (4, 0, 0, 0, 0)]


def test_texts_without_blanks_are_read_once(spark):
    # Made-up numbers after words of any length.
    long = "漢字" * 500_000
    texts = [long, long + "1234 " + long, *[f"{'w' * 300} {'v' * 300} +1555010{i:04d}" for i in range(12)], f"{'w' * 300} {'v' * 300} 555-0199"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in personal_data.personal_data(rows).collect()}
    assert found[0] == found[1] == [] and found[14] == ["555-0199"]


def _labelled(spark, bad: str):
    """Made-up documents of which every fourth is bad."""
    rows = [(i, _words(i, 80) if i % 4 else bad.format(_words(i, 30).upper().replace(" ", "!! ")), None, "s", None, 1) for i in range(400)]
    return spark.createDataFrame([*rows, (900, None, None, None, None, 1)], DOCS), spark.createDataFrame(
        [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int"
    )


def test_quality_is_learned_from_labels(spark, none):
    docs, labels = _labelled(spark, "{}")
    rows = [r for r in quality.quality_scores(docs, labels).collect() if r["doc_id"] < 400]
    held_out = [r["predicted"] == int(r["doc_id"] % 4 > 0) for r in rows if r["held_out"]]
    assert len(held_out) > 50 and np.mean(held_out) > 0.95
    assert quality.quality_scores(docs, labels.limit(0)).filter("score != 0.5").count() == 0
    assert quality.quality_scores(none, labels).count() == 0


def test_each_document_is_kept_for_its_own_quality(spark):
    docs, labels = _labelled(spark, "{}")
    good, bad = _words(401, 80), _words(404, 30).upper().replace(" ", "!! ")
    more = spark.createDataFrame([(i, t, None, "s", None, 1) for i in (None, 901) for t in (good, bad)], docs.schema)
    kept = quality.drop_low_quality(docs.unionByName(more), labels)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.filter("doc_id IS NULL OR doc_id = 901").collect()) == [("901", good), ("None", good)]
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_toxic_documents_are_found(spark, none):
    docs, labels = _labelled(spark, "some words you idiot and {}")
    found = {r["doc_id"] for r in toxicity.toxic_documents(docs, labels).collect()}
    assert found == set(range(0, 400, 4))
    assert toxicity.toxic_documents(none, labels).count() == 0
    assert toxicity.toxic_documents(docs, labels.limit(0)).count() == 0


def test_benchmark_passages_are_found_when_reworded(spark, docs, none):
    item = _words(50, 40).split()
    reworded = [w if i % 8 else "other" for i, w in enumerate(item)]
    more = spark.createDataFrame(
        [(50, _words(51, 200) + " " + " ".join(item) + " " + _words(52, 90), None, None, None, 1), (51, " ".join(reworded), None, None, None, 1)], DOCS
    )
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs.unionByName(more), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(50, 1), (51, 1)]
    assert decontamination.contaminated_documents(none, benchmark).count() == 0


def test_every_exact_copy_from_a_long_benchmark_is_found(spark):
    items = [(i, _words(i, 12 + i % 36)) for i in range(3000)]
    rows = [(i, f"{_words(i + 10000, 20)} {text} {_words(i + 5000, 20)}", None, None, None, 1) for i, text in items]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i, _ in items}


def test_reworded_passages_are_found(spark):
    """A fifth of all words is replaced, in passages of more directions than the latent space has."""
    pick, items, rows = random.Random(8), [(i, _words(i, 15 + i % 40)) for i in range(400)], []
    for i, text in items:
        words = [w if pick.random() >= 0.2 else _words(pick.randrange(10**6), 1) for w in text.split()]
        rows.append((i, f"{_words(i + 10000, 60)} {' '.join(words)} {_words(i + 5000, 60)}", None, None, None, 1))
    found = decontamination.contaminated_documents(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in found}
    assert len(pairs & {(i, i) for i, _ in items}) >= 0.9 * len(items) and all(a == b for a, b in pairs)


def test_exact_copies_need_no_answer(spark, docs):
    item, reworded = _words(60, 40), " ".join(w if i % 8 else "other" for i, w in enumerate(_words(60, 40).split()))
    benchmark = spark.createDataFrame([(1, item, "something else entirely")], "item_id long, text string, answer string")
    rows = spark.createDataFrame([(70, f"so {item} there", None, None, None, 1), (71, reworded, None, None, None, 1)], DOCS)
    assert [r["doc_id"] for r in decontamination.contaminated_documents(docs.unionByName(rows), benchmark).collect()] == [70]


def test_copies_of_a_benchmark_are_dropped_by_their_own_text(spark, docs):
    item = _words(50, 40)
    more = spark.createDataFrame([(i, t, None, None, None, 1) for i in (None, 90) for t in (f"so {item} there", _words(91, 50))], DOCS)
    kept = decontamination.drop_contaminated(docs.unionByName(more), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and kept.count() == docs.count() + 2 and kept.filter(F.contains("text", F.lit(item))).count() == 0


def test_small_sources_come_near_their_targets(spark):
    """Few documents of very different lengths."""
    pick = random.Random(3)
    rows = [(i, "w " * int(10 ** pick.uniform(0.5, 3.5)), None, f"s{i % 9}", None, 1) for i in range(360)]
    mixed = mixing.mixed_sizes(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(mixed) == 9 and all(abs(r["taken"] - r["target"]) <= 0.05 * r["target"] for r in mixed)


def test_urls_follow_the_longest_rule(spark):
    urls = ["https://A.net/x", "http://www.example.net/en/1?q", "http://example.com/de/2", "http://casino-win.org/a", "nourl", None, "http://fine.org/fr/"]
    pages = spark.createDataFrame([(i, u, "<title>fine words</title>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in url_filter.judged_urls(pages).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["net/", "example.net/en/", "example.com/de/", None, None, None, "org/fr/"]
    assert [found[i]["verdict"] for i in range(7)] == ["block", "allow", "block", "block", "allow", "allow", "allow"]
    assert (found[0]["host"], found[1]["path"], found[4]["host"]) == ("a.net", "/en/1", "")
    assert url_filter.judged_urls(pages.limit(0)).count() == 0


def test_rare_words_count_in_full(spark, monkeypatch):
    urls = [f"http://{a}{b}.org/{c}/{a}" for a in ("casino", "garden", "river") for b in ("bets", "tools", "stone") for c in ("Luckyspin", "news")]
    titles = ["garden tools", "river stone", "lucky spin", "news news news", "lucky river"]
    pages = spark.createDataFrame(
        [(i, u, f"<title>{titles[i % 5]}</title>") for i, u in enumerate([*urls, "http://new.org/luckyspin"])], "page_id long, url string, html string"
    )

    def judged() -> dict:
        return {r["page_id"]: (r["words"], r["verdict"], pytest.approx(r["score"])) for r in url_filter.judged_urls(pages).collect()}

    whole = judged()
    monkeypatch.setattr(url_filter, "DICTIONARY_WORDS", 2)
    monkeypatch.setattr(url_filter, "MODEL_WORDS", 2)
    found = {i: (words, verdict, score.expected) for i, (words, verdict, score) in judged().items()}
    assert found == whole and "lucky spin" in found[0][0]


def test_names_are_split_into_known_words():
    assert url_filter.split_name("cheappills", {"cheap": 3.0, "pills": 4.0, "pill": 5.0}) == ["cheap", "pills"]


def test_main_text_drops_what_is_not_the_article(spark):
    menu = "Home Products Services Contact us today for a free quote and many more offers from our friendly team of experts"
    page = f"<nav>{menu}</nav><article><h1>A &amp; B</h1><p>One<br>two <b>three</b><script>x='</p>'</script><p>four<div class='comments'>me too</div></article><footer>f"
    bare = [f"<div>{menu}</div><p>{_words(i, 20)}</p>" for i in range(3)]
    pages = spark.createDataFrame([(i, "http://h.org/a", h) for i, h in enumerate([page, None, *bare])], "page_id long, url string, html string")
    found = {r["page_id"]: re.sub(" +", " ", r["text"]) for r in main_text.main_texts(pages).collect()}
    assert found == {0: "A & B\nOne two three\nfour", 1: "", 2: _words(0, 20), 3: _words(1, 20), 4: _words(2, 20)}


def test_a_malformed_page_keeps_its_text(spark):
    rows = [(i, "http://h.org/", f"<article>one {m}<p>two</article>") for i, m in enumerate(["<![foo[y]]>", "<![ 1 ]>", ""])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["text"] for r in main_text.main_texts(pages).collect()} == {"one\ntwo"}


def test_documents_with_one_id_or_none_are_judged_apart(spark):
    """Different texts share an id or have none; two of them repeat a passage."""
    passage = _words(70, 60)
    texts = [(7, _words(71, 80)), (7, _words(72, 80)), (None, _words(73, 80)), (None, _words(74, 80)), (7, passage), (None, f"{passage} {_words(75, 10)}"), (8, passage), (8, passage)]
    docs = spark.createDataFrame([(i, t, None, None, None, 1) for i, t in texts], DOCS).repartition(3)
    removed = sorted(r["n_removed"] for r in repeated_passages.without_repeated_passages(docs).collect())
    size = len(passage)
    assert removed[:5] == [0] * 5 and all(size <= n <= size + 1 for n in removed[5:])
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted((str(i), t) for i, t in texts[:5])


def test_texts_on_one_template_are_not_compared_pair_by_pair(spark):
    """Each text has a fifth of its own words, so none is similar enough to another."""
    template = _words(80, 240)
    rows = [(i, f"{template} {_words(1000 + i, 60)}", i) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, component long")
    members = texts.select(F.lit(1).alias("bucket"), "doc_id")
    assert near_dedup._open_pairs(members, texts.select("doc_id", "component"), texts.select("doc_id", "text")).count() == 0
    near = spark.createDataFrame([(900, rows[5][1] + " end", 900)], texts.schema)
    more = texts.unionByName(near)
    found = near_dedup._open_pairs(more.select(F.lit(1).alias("bucket"), "doc_id"), more.select("doc_id", "component"), more.select("doc_id", "text"))
    assert [(r["a"], r["b"]) for r in found.collect()] == [(5, 900)]
