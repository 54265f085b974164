"""Record extraction from stored pages: hand-built odd pages and a round trip."""

import datetime as dt
import html as html_lib

import duckdb
import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import extract
from encore.schemas import RAW_FIELDS
from tests.compare import data_dir

AT = dt.datetime(2026, 11, 1, 12, 0)

CARD = """<div class="PosterCatalogItem-card">
<div class="PosterCard-subtitle">{type}</div>
<div class="PosterCard-contentWrapper">{name}</div>
<div class="PosterCard-age">16+</div><div class="PosterCard-time">19:00</div>
<div class="PosterCard-sceneText">Основная сцена</div>{tickets}
<div class="PosterCard-price">от 500 до 3&nbsp;000 ₽</div></div>"""

# A made-up page with the markup problems stored pages are known to have.
ODD_PAGE = """<html><head><script>var tpl = '<div class="PosterCatalogItem"><div class="PosterCatalogItem-card">
<div class="PosterCard-contentWrapper">Из скрипта</div></div></div>';</script></head><body>
<!-- <div class="PosterCatalogItem"><div class="PosterCatalogItem-card">закомментировано</div></div> -->
<div class="PosterCatalogItem featured"><div class="PosterCatalogItem-date">3 января</div>
<div class="PosterCatalogItem-day">среда</div>
<div class="PosterCatalogItem-cardHeader">не карточка</div>
""" + CARD.format(type="Опера", name=" <b>Ромео</b> &amp; Джульетта<br>\n",
                  tickets='<div class="PosterCard-tickets">25 билетов</div>') + \
    CARD.format(type="Балет", name="Пустые билеты", tickets='<div class="PosterCard-tickets"></div>') + \
    CARD.format(type="Концерт", name="Распродано",
                tickets='<button class="PosterCard-button RoundedButton isDisabled">Нет</button>'
                        '<button class="RoundedButton PosterCard-button isTransparentBlack">Купить</button>') + \
    """</div>
<div class="PosterCatalogItem"><div class="PosterCatalogItem-date">4 января</div></div>
<div class="PosterCatalogItem"><div class="PosterCatalogItem-date">5 января</div>
<div class="PosterCatalogItem-card"><div class="PosterCard-contentWrapper">Оборвано</div><div class="PosterCard-pr"""


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TIMETABLE_PAGES)


def test_odd_page_rows(spark):
    pages = pages_df(spark, [(1, 10, 7, "u?month=2027-01", AT, ODD_PAGE), (1, 10, 7, "u?month=2027-01", AT, ODD_PAGE)])
    got = extract.page_cards(extract.parse_pages(pages)).orderBy("type").collect()
    by_name = {r["name"]: r for r in got}
    assert len(got) == 4, [r["name"] for r in got]
    romeo = by_name[" Ромео & Джульетта\n"]
    assert romeo["date"] == "3 января" and romeo["day_of_week"] == "среда"
    assert romeo["tickets"] == "25 билетов"
    assert romeo["price"] == "от 500 до 3 000 ₽"
    assert by_name["Пустые билеты"]["tickets"] == ""
    # The disabled button's classes are in another order, so the exact match
    # fails and the transparent button is taken.
    assert by_name["Распродано"]["tickets"] == "Купить"
    cut = by_name["Оборвано"]
    assert cut["date"] == "5 января" and cut["day_of_week"] is None and cut["price"] is None
    assert "Из скрипта" not in by_name and all("закомментировано" not in (n or "") for n in by_name)


def test_audit_and_problems(spark):
    rows = [(1, 10, 7, "u", AT, ODD_PAGE), (2, 11, 7, "u", AT, None),
            (3, 12, 7, "u", AT, "<html><body><div class='PosterCatalogItem'></div></body></HTML>  \n")]
    parsed = extract.parse_pages(pages_df(spark, rows))
    audit = {r["page_id"]: r for r in extract.page_audit(parsed).collect()}
    assert (audit[1]["day_blocks"], audit[1]["cards"], audit[1]["complete"]) == (3, 4, False)
    assert audit[1]["cards_without_name"] == 0 and audit[1]["cards_without_tickets"] == 1
    assert (audit[2]["day_blocks"], audit[2]["cards"], audit[2]["complete"]) == (0, 0, False)
    assert (audit[3]["day_blocks"], audit[3]["cards"], audit[3]["complete"]) == (1, 0, True)
    problems = {r["page_id"]: r["problem"] for r in extract.page_problems(parsed).collect()}
    assert problems == {2: "no_html", 3: "no_cards"}


@pytest.mark.parametrize("field, end, text", [
    ("name", "Опе</di", "Опе"), ("name", "Опера<", "Опера"), ("price", "500<b cla", "500"), ("price", "1 < 2", "1 < 2")])
def test_page_cut_inside_a_field(field, end, text):
    """A made-up page that ends in a tag: the rest of the tag isn't text."""
    cls = {"name": "PosterCard-contentWrapper", "price": "PosterCard-price"}[field]
    page = f'<div class="PosterCatalogItem"><div class="PosterCatalogItem-card"><div class="{cls}">{end}'
    assert extract.extract_records(page)[1][0][field] == text


def test_pages_are_parsed_before_the_shuffle(spark):
    plan = extract.parse_pages(pages_df(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert "html#" not in plan[:plan.index("MapInArrow")]


def test_custom_layout(spark):
    page = "<nav><ul><li><a>один</a><a>два</a></li><li>без ссылки</li><nav><li><a>вложено</a></li></nav></ul></nav>"
    layout = extract.custom_layout("nav", "li", "a")
    got = extract.page_cards(extract.parse_pages(pages_df(spark, [(1, 1, 1, "u", AT, page)]), layout), layout)
    assert sorted(r["field"] or "-" for r in got.collect()) == ["-", "вложено", "один"]


def _render(row):
    def div(cls, value):
        return "" if value is None else f'<div class="{cls}">{html_lib.escape(value)}</div>'
    return ('<div class="PosterCatalogItem">' + div("PosterCatalogItem-date", row["date"])
            + div("PosterCatalogItem-day", row["day_of_week"]) + '<div class="PosterCatalogItem-card">'
            + div("PosterCard-subtitle", row["type"]) + div("PosterCard-contentWrapper", row["name"])
            + div("PosterCard-age", row["age"]) + div("PosterCard-time", row["time"])
            + div("PosterCard-sceneText", row["scene"]) + div("PosterCard-tickets", row["tickets"])
            + div("PosterCard-price", row["price"]) + "</div></div>")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rendered_rows_extract_back_unchanged(spark, scale):
    path = f"{data_dir(scale)}/performance_rows.parquet"
    raw = duckdb.sql(f"SELECT * FROM read_parquet('{path}')").df()
    raw = raw.astype(object).where(raw.notna(), None)
    pages = []
    for page_id, (run_id, group) in enumerate(raw.groupby("run_id", sort=True)):
        body = "".join(_render(r) for _, r in group.iterrows())
        pages.append((page_id, int(run_id), int(group["venue_id"].iloc[0]), "u", AT,
                      f"<html><body><script>var x = '<div class=\"PosterCatalogItem-card\">';</script>{body}"
                      "</body></html>"))
    got = extract.page_cards(extract.parse_pages(pages_df(spark, pages)))
    actual = sorted(((r["run_id"], *[r[f] for f in RAW_FIELDS]) for r in got.collect()), key=repr)
    expected = sorted(((int(r["run_id"]), *[r[f] for f in RAW_FIELDS]) for _, r in raw.iterrows()), key=repr)
    assert len(actual) == len(expected)
    assert actual == expected


def test_load_timetable_pages_distinct(spark):
    from encore.plans import jobs
    base = data_dir("odd")
    rows = jobs.load_timetable(spark, base)
    per_page = rows.groupBy("page_id").count()
    audit = jobs.page_extraction_audit(spark, base)
    joined = audit.join(per_page, "page_id", "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("cards"))
    assert joined.count() == 0
    pages = duckdb.sql(f"SELECT count(DISTINCT page_id) FROM read_parquet('{base}/timetable_pages.parquet')").fetchall()[0][0]
    assert audit.count() == pages
