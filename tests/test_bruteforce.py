"""Queries without reference SQL, checked against plain-Python versions on the test tables."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from farelake.functions.names import fold_name
from farelake.plans import analytics, files
from farelake.schemas import DISPLAY_HEADERS

from tests.compare import difference


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _parse_date(text):
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%d/%m/%Y", r"\d{2}/\d{2}/\d{4}")):
        if text is not None and re.fullmatch(pat, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def test_airline_matching(spark, folder):
    flights, airlines = _rows(folder, "flights"), _rows(folder, "airlines")
    by_key = {fold_name(a["name"]): a for a in airlines}
    codes = [
        (f["id"], f["company"], by_key.get(fold_name(f["company"]), {}).get("name"),
         by_key.get(fold_name(f["company"]), {}).get("code_name"))
        for f in flights
    ]
    got = analytics.offers_with_airline_codes_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], codes)

    stats = defaultdict(list)
    for f in flights:
        if f["company"] is not None and fold_name(f["company"]) not in by_key:
            stats[f["company"]].append(_parse_date(f["scraping_date"]))
    unknown = [
        (c, len(ds), min((d for d in ds if d), default=None), max((d for d in ds if d), default=None))
        for c, ds in stats.items()
    ]
    got = analytics.unknown_airlines_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], unknown)

    parts = []
    for c in {f["company"] for f in flights if f["company"] is not None}:
        pieces = c.split(",")
        for i, p in enumerate(pieces, 1):
            p = p.strip(" ")
            match = by_key.get(fold_name(p)) if p else None
            parts.append((c, i, p, match["name"] if match else None, len(pieces) > 1))
    got = analytics.canonical_airline_names_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], parts)


def _csv_fields(text):
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text):
        return None
    return next(csv.reader([text], strict=True))


def test_snapshot_backfill_and_checks(spark, folder):
    lines = _rows(folder, "snapshot_lines")
    records, per_file = [], defaultdict(dict)
    for r in lines:
        per_file[r["file_name"]][r["line_no"]] = r["line"]
    checks = []
    seqs = {f: tuple(v[k] for k in sorted(v)) for f, v in per_file.items()}
    for f, byno in per_file.items():
        crlf = empty = bad = recs = 0
        for no, line in byno.items():
            text = line[:-1] if line.endswith("\r") else line
            crlf += line.endswith("\r")
            empty += text == ""
            if no == 1 or text == "":
                continue
            fields = _csv_fields(text)
            if fields is not None and len(fields) == 9:
                recs += 1
                records.append((f, no, *fields))
            else:
                bad += 1
        first = byno.get(1, "")
        head = first[:-1] if first.endswith("\r") else first
        copies = sorted(g for g in seqs if g != f and seqs[g] == seqs[f])
        checks.append(
            (f, len(byno), head.removeprefix("\ufeff") == ",".join(DISPLAY_HEADERS), first.startswith("\ufeff"),
             crlf, empty, bad, recs, copies[0] if copies else None)
        )
    got = files.backfill_from_snapshots_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], records)
    got = files.snapshot_file_checks_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], checks)


def _scan_tuples(body):
    """Walk an INSERT body character by character, yielding each tuple's values."""
    i, n = 0, len(body)
    while i < n:
        if body[i] != "(":
            i += 1
            continue
        i += 1
        values, cur, quoted, in_quote = [], [], False, False
        while i < n:
            ch = body[i]
            if in_quote:
                if ch == "\\" and i + 1 < n:
                    nxt = body[i + 1]
                    cur.append({"n": "\n", "t": "\t", "0": "\0"}.get(nxt, nxt))
                    i += 2
                    continue
                if ch == "'":
                    in_quote = False
                else:
                    cur.append(ch)
            elif ch == "'":
                in_quote, quoted = True, True
            elif ch in ",)":
                text = "".join(cur)
                values.append(text if quoted else (None if text.strip() == "NULL" else text.strip()))
                cur, quoted = [], False
                if ch == ")":
                    i += 1
                    break
            else:
                cur.append(ch)
            i += 1
        yield values


def test_dump_loading(spark, folder):
    prefix = re.compile(r"INSERT INTO `([^`]+)` VALUES ")
    flights, counts = [], defaultdict(lambda: [0, 0, 0, 0, None, None])
    for r in sorted(_rows(folder, "dump_lines"), key=lambda r: r["line_no"]):
        m = prefix.match(r["line"])
        if not m:
            continue
        table = m.group(1)
        tuples = list(_scan_tuples(r["line"][m.end():]))
        c = counts[table]
        c[0] += 1
        c[1] += len(tuples)
        c[2] += sum(v is None for t in tuples for v in t)
        c[3] = max(c[3], len(r["line"]))
        c[4] = r["line_no"] if c[4] is None else min(c[4], r["line_no"])
        c[5] = r["line_no"] if c[5] is None else max(c[5], r["line_no"])
        if table == "flights":
            flights += [(r["line_no"], pos, *vals) for pos, vals in enumerate(tuples, 1)]
    got = files.load_sql_dump_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], flights)
    got = files.dump_table_counts_job(spark, folder).collect()
    assert not difference([tuple(r) for r in got], [(t, *c) for t, c in counts.items()])


def test_cheapest_paths_match_floyd_warshall(spark, folder):
    import regex

    from farelake.functions.parsing import PRICE_PATTERN

    # Java's \h spelled out for the regex module, which knows \p{Sc} and possessive quantifiers.
    horizontal = "[\t \u00a0\u1680\u180e\u2000-\u200a\u202f\u205f\u3000]"
    price_re = regex.compile(PRICE_PATTERN.replace("\\h", horizontal))
    cost = {}
    for f in _rows(folder, "flights"):
        s, d, p = f["departure"], f["arrival"], f["price"]
        m = price_re.fullmatch(p) if p is not None else None
        if s is None or d is None or s == d or not m or not m.group(1).isascii():
            continue
        v = int(m.group(1).replace(",", ""))
        if v < 2**63:
            cost[(s, d)] = min(cost.get((s, d), v), v)
    nodes = sorted({x for e in cost for x in e})
    best = {e: (w, 1) for e, w in cost.items()}
    for k in nodes:
        for i in nodes:
            for j in nodes:
                if i != j and (i, k) in best and (k, j) in best:
                    cand = (best[(i, k)][0] + best[(k, j)][0], best[(i, k)][1] + best[(k, j)][1])
                    if (i, j) not in best or cand < best[(i, j)]:
                        best[(i, j)] = cand
    got = {(r.origin, r.destination): (r.total_cost, r.legs) for r in analytics.cheapest_connection_paths_job(spark, folder).collect()}
    assert got == best


def test_unified_history_counts_every_source_row(spark, folder):
    from farelake.plans import pages

    got = pages.unified_offer_history_job(spark, folder)
    counts = Counter(r.source for r in got.select("source").collect())
    assert counts["store"] == len(_rows(folder, "flights"))
    assert counts["snapshot"] == files.backfill_from_snapshots_job(spark, folder).count()
    assert counts["dump"] == files.load_sql_dump_job(spark, folder).count()
    assert got.select("source", "source_key").distinct().count() == got.count()
