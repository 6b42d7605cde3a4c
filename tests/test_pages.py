"""Captured result pages: card parsing, checks, attempt choice and capture health."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.operators import extraction
from farelake.sources.pages import page_cards, parse_cards

# Made-up result-page markup for the tests.


def card(dep="6:00 AM", arr="8:10 AM", airline="Cobalt Airways", price="&#8363;5,338,200", extra=""):
    parts = ['<div class="yR1fYc x1">']
    if dep is not None:
        parts.append(f'<span aria-label="Departure time: {dep}." role="text">{dep}</span>')
    if arr is not None:
        parts.append(f'<span aria-label="Arrival time: {arr}.">{arr}</span>')
    if airline is not None:
        parts.append(f'<div class="sSHqwe tPgKwe ogfYpf extra"><span>{airline}</span></div>')
    parts.append("<br>typical")
    if price is not None:
        parts.append(f'<div class="YMlIz FpEdX"><span>{price}</span></div>')
    parts.append(extra + "</div>")
    return "".join(parts)


def page(*cards):
    return (
        "<html><head><script>var t='<div class=\"yR1fYc\"><span aria-label=\"Departure time: 1:00 AM\">';"
        "</script></head><body><!-- <div class=\"yR1fYc\"></div> --><ul>"
        + "".join(f"<li>{c}" for c in cards)
        + "</ul></body></html>"
    )


def test_parse_cards_fields_entities_and_noise():
    html = page(
        card(arr='1:45 AM<sup>+1</sup>', airline="Tern &amp; Finch Air", extra='<div class="YMlIz FpEdX"><span>&#8363;9</span></div>'),
        card(airline=None),
        card(price="Price unavailable"),
    )
    cards = parse_cards(html)
    assert [c["card_pos"] for c in cards] == [1, 2, 3]
    assert cards[0]["arrival_text"] == "1:45 AM+1"
    assert cards[0]["airline_text"] == "Tern & Finch Air"
    assert cards[0]["price_text"] == "₫5,338,200"
    assert cards[1]["airline_text"] is None
    assert cards[2]["price_text"] == "Price unavailable"


def test_empty_and_missing_pages():
    assert parse_cards("") == [] and parse_cards(None) == [] and parse_cards("<html><p>none") == []


SEARCHES = [
    (1, dt.date(2025, 6, 2), "AAA", "BBB", "2025-07-01", "2025-07-05"),
    (2, dt.date(2025, 6, 2), "AAA", "BBB", "2025-07-02", "2025-07-05"),
    (3, dt.date(2025, 6, 2), "AAA", "BBB", "2025-07-03", "2025-07-05"),
    (4, dt.date(2025, 6, 3), "AAA", "CCC", "2025-07-03", "2025-07-05"),
]


@pytest.fixture
def parsed(spark):
    pages = [
        # Search 1: two identical cards and one without an airline on the first try.
        (10, 1, 1, page(card(), card(), card(airline=None))),
        # Search 2: empty first attempt, good second and third.
        (20, 2, 1, page()),
        (21, 2, 2, page(card(dep="12:10 AM", arr="2:05 PM+1", price="Price unavailable"))),
        (22, 2, 3, page(card(price="&#8363;1,000"))),
        # Search 3: five empty attempts, then a good sixth.
        *[(30 + a, 3, a, page(card(dep="6 PM"))) for a in range(1, 6)],
        (36, 3, 6, page(card())),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, search_id bigint, attempt int, html string")
    return page_cards(df).cache()


@pytest.fixture
def searches(spark):
    return spark.createDataFrame(
        SEARCHES, "search_id bigint, observed_on date, departure string, arrival string, date_leave string, date_return string"
    )


def test_offers_take_first_good_attempt(parsed, searches):
    offers = extraction.extract_offers(parsed, searches).orderBy("search_id", "card_pos").collect()
    assert [(o.search_id, o.attempt, o.card_pos) for o in offers] == [(1, 1, 1), (1, 1, 2), (2, 2, 1)]
    first = offers[0]
    assert (first.depart_time, first.arrive_time, first.day_offset, first.company, first.price) == (
        "06:00",
        "08:10",
        0,
        "Cobalt Airways",
        "5,338,200",
    )
    night = offers[2]
    assert (night.depart_time, night.arrive_time, night.day_offset, night.price) == ("00:10", "14:05", 1, None)
    assert night.scraping_date == dt.date(2025, 6, 2)


def test_rejects_and_counts(parsed):
    rejects = {(r.page_id, r.card_pos): (r.reject_reason, r.raw_text) for r in extraction.rejected_cards(parsed).collect()}
    assert rejects[(10, 3)] == ("missing_airline", None)
    assert rejects[(31, 1)] == ("bad_departure_time", "6 PM")
    counts = {r.page_id: tuple(r)[3:] for r in extraction.extraction_counts(parsed).collect()}
    assert counts[10] == (3, 3, 3, 2, 2)
    assert counts[20] == (0, 0, 0, 0, 0)
    assert counts[31] == (1, 0, 0, 0, 0)


def test_exhausted_and_capture_health(parsed, searches):
    exhausted = {r.search_id: r.attempts_tried for r in extraction.exhausted_searches(parsed, searches).collect()}
    assert exhausted == {3: 5, 4: 0}
    health = {r.observed_on: tuple(r)[1:] for r in extraction.capture_success_by_day(parsed, searches).collect()}
    assert health[dt.date(2025, 6, 2)] == (3, 1, 1, 1, 0, 10)
    assert health[dt.date(2025, 6, 3)] == (1, 0, 0, 0, 1, 0)


def test_page_report(parsed, searches):
    offers = extraction.extract_offers(parsed, searches)
    rows = {r.date_leave: r for r in extraction.page_offer_report(offers).collect()}
    assert rows[dt.date(2025, 7, 1)].min_price == 5338200 and rows[dt.date(2025, 7, 1)].offers == 2
    assert rows[dt.date(2025, 7, 2)].min_price is None and rows[dt.date(2025, 7, 2)].avg_price is None


def test_run_extraction_writes_every_output(spark, searches, scratch_dir):
    from farelake.plans.pages import run_extraction

    pages = spark.createDataFrame(
        [(10, 1, 1, page(card(), card(airline=None))), (20, 2, 1, page())],
        "page_id bigint, search_id bigint, attempt int, html string",
    )
    run = run_extraction(spark, pages, searches, f"{scratch_dir}/extraction")
    assert spark.read.parquet(run.offers).count() == 1
    assert spark.read.parquet(run.rejects).count() == 1
    assert {r.search_id for r in spark.read.parquet(run.exhausted).collect()} == {2, 3, 4}
    assert spark.read.parquet(run.counts).count() == 2
    snapshot = spark.read.option("header", True).csv(run.snapshots).collect()
    assert [(r["Company"], r["Price"]) for r in snapshot] == [("Cobalt Airways", "5,338,200")]


@pytest.mark.parametrize("markup", ["<![foo[y]]>", "<![ 1 ]>", "<![if IE]>", "<!x>", "</ >", "<![endif", "<![CDATA[x]]>"])
def test_unknown_markup_costs_nothing(markup):
    assert parse_cards(page(card()).replace("<ul>", markup + "<ul>")) == parse_cards(page(card()))


def test_one_bad_page_costs_one_page(spark, monkeypatch):
    from farelake.sources import pages as source

    schema = "page_id long, search_id long, attempt int, html string"
    good = page(card(), card(), card(price=None))
    rows = [
        (1, 1, 1, good[:-9]), (2, 1, 2, good + " \n"), (3, 1, 3, good), (4, 2, 1, good[: len(good) // 2]), (5, 2, 7, good),
        (6, 3, 2, page()), (7, 4, 1, good.replace("</html>", "</HTML>")), (8, 4, 1, good), (9, 5, 1, "broken" + good), (10, 5, 2, good),
    ]
    parse = source.parse_cards

    def failing(html, sel):
        if html.startswith("broken"):
            raise RecursionError
        return parse(html, sel)

    monkeypatch.setattr(source, "parse_cards", failing)
    assert source.checked_cards(rows[8][3]) == ([], "unreadable: RecursionError")
    parsed = page_cards(spark.createDataFrame(rows[:8], schema))
    assert {r["page_id"]: r["reason"] for r in extraction.damaged_pages(parsed).collect()} == {1: "cut_short", 4: "cut_short"}
    found = sorted(tuple(r) for r in extraction.recovered_captures(parsed).collect())
    assert found == [(1, 3, 1, 2, 2), (2, 2, 1, None, 0), (3, 1, 0, None, 0), (4, 2, 0, 1, 4)]


def test_only_days_with_new_offers_get_a_snapshot(spark, scratch_dir):
    import glob

    from farelake.plans.pages import run_extraction

    searches = spark.createDataFrame(
        [(i, dt.date(2025, 6, day), "AAA", "BBB", "2025-07-01", "2025-07-05") for i, day in ((1, 2), (2, 3), (3, 3))],
        "search_id bigint, observed_on date, departure string, arrival string, date_leave string, date_return string",
    )
    rows = [(i, i, 1, page(card())) for i in (1, 2, 3)]
    written = []
    for upto in (2, 2, 3):
        pages = spark.createDataFrame(rows[:upto], "page_id long, search_id long, attempt int, html string")
        run = run_extraction(spark, pages, searches, f"{scratch_dir}/out")
        written.append(set(glob.glob(f"{run.snapshots}/*/part*")))
    assert len(written[0]) == 2 and written[1] == written[0]
    assert {f for f in written[2] if "06-02" in f} < written[0] and not {f for f in written[2] if "06-03" in f} & written[0]
    assert spark.read.option("header", True).csv(run.snapshots).count() == spark.read.parquet(run.offers).count() == 3
    only_offers = run_extraction(spark, pages, searches, f"{scratch_dir}/offers_only", outputs=())
    assert [f.rsplit("/", 1)[-1] for f in glob.glob(f"{scratch_dir}/offers_only/*")] == ["offers"] and spark.read.parquet(only_offers.offers).count() == 3


def test_context_is_stamped_on_every_offer(spark):
    offers = spark.createDataFrame([("Air",), (None,)], "company string")
    stamped = extraction.stamp_context(offers, "2025-06-02", {"departure": "AAA"}).collect()
    assert {(r["scraping_date"], r["departure"]) for r in stamped} == {(dt.date(2025, 6, 2), "AAA")} and len(stamped) == 2


def test_plain_markup_gives_the_cards_of_the_general_parser(monkeypatch):
    from farelake.sources import pages as source

    whole = page(card(arr="1:45 AM +1", airline="Tern &amp; Finch"), "<p hidden>" + card(extra="<br/><div class='YMlIz FpEdX'/>"))
    plain = [whole, whole.replace("</li>", ""), whole + "</p>", whole.replace("<ul>", "<UL><!-- a > b -- >"), whole.replace("</div>", "", 1)]
    odd = [whole[:-60], whole.replace("<ul>", "<ul class=a>1 < 2"), whole.replace("</script>", "</script ><style>")]
    quick = [parse_cards(html) for html in plain + odd]
    monkeypatch.setattr(source, "_plain_cards", lambda html, sel: None)
    assert [parse_cards(html) for html in plain + odd] == quick and len(quick[0]) == 2
    monkeypatch.undo()
    # Plain pages never reach the slower parser.
    monkeypatch.setattr(source, "_CardParser", None)
    assert [parse_cards(html) for html in plain] == quick[: len(plain)]
