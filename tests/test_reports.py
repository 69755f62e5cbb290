"""Report tests using synthetic datasets small enough to verify by hand."""

import datetime

import pytest

from tests.odd_extract import write_extract
from tests.support import collect_sorted
from tillhouse.queries import cleaning, deliveries, reports

day = datetime.date.fromisoformat


def days(start_date, end_date):
    return range(day(start_date).toordinal(), day(end_date).toordinal() + 1)


def make_calendar_rows(dateids, unparseable_dates=()):
    iso_dates = {
        dateid: datetime.date.fromordinal(dateid).isoformat() for dateid in dateids
    }
    return [
        (dateid, "?" if text in unparseable_dates else text, *[None] * 5)
        for dateid, text in iso_dates.items()
    ]


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_product(product_id, name=None, category=None, price=None):
    return product_id, name, category, None, None, price


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted(
        job(spark, write_extract(tmp_path, **tables))
    )


def test_trading_gaps_include_temporary_and_ongoing_closures_but_not_unparseable_dates(
    run,
):
    january = days("2023-01-01", "2023-01-31")
    closed_days = days("2023-01-05", "2023-01-07")
    open_days = {
        1: january,
        2: january[:10],
        3: set(january) - set(closed_days),
        4: january[20:],
    }
    sales = [
        (dateid, 1, store, 1, "1")
        for store, dateids in open_days.items()
        for dateid in dateids
        for _ in range(20)
    ]
    actual = run(
        reports.store_trading_gaps,
        base_sales=add_row_ids(sales),
        base_calendar=make_calendar_rows(january, ["2023-01-15"]),
    )
    assert actual == [
        (2, day("2023-01-11"), day("2023-01-31"), 20, 400, True),
        (3, day("2023-01-05"), day("2023-01-07"), 3, 54, False),
    ]


def test_like_for_like_growth_compares_only_stores_open_throughout_both_months(run):
    all_days = days("2022-01-01", "2023-01-31")
    closed_days = days("2022-01-05", "2022-01-24")
    open_days = {
        1: all_days,
        2: all_days[30:],
        3: all_days[:-15],
        4: set(all_days) - set(closed_days),
    }
    prices = {
        dateid: "110" if dateid in all_days[365:] else "100" for dateid in all_days
    }
    actual = run(
        reports.like_for_like_growth,
        base_sales=add_row_ids(
            (dateid, 1, store, 1, prices[dateid])
            for store, dateids in open_days.items()
            for dateid in dateids
        ),
        base_calendar=make_calendar_rows(all_days),
        base_stores=[(store, None, None, "North") for store in open_days],
    )
    assert actual[-1] == (
        "North",
        day("2023-01-01"),
        4,
        1,
        11990,
        3410,
        3100,
        pytest.approx(0.1),
    )


def test_revenue_bridge_includes_discontinued_category_and_reconciles_with_returns(run):
    day_2021, day_2022, day_2023 = (
        day(f"{year}-06-01").toordinal() for year in (2021, 2022, 2023)
    )
    sales = [
        (day_2021, 1, 1, 10, "100"),
        (day_2021, 3, 1, 1, "40"),
        (day_2022, 1, 1, 12, "132"),
        (day_2022, 1, 1, -1, "-11"),
        (day_2022, 2, 1, 1, "5"),
        (day_2023, 2, 1, None, "6"),
    ]
    products = [
        make_product(1, category="Home"),
        make_product(2, category="Home"),
        make_product(3, category="Toys"),
    ]
    tables = {
        "base_products": products,
        "base_calendar": make_calendar_rows([day_2021, day_2022, day_2023]),
    }
    assert run(
        reports.revenue_bridge_by_category, base_sales=add_row_ids(sales), **tables
    ) == [
        ("Home", 2022, 100, 0, 5, 20, 12, -11, 126),
        ("Home", 2023, 126, 137, 0, 0, 0, 17, 6),
        ("Toys", 2022, 40, 40, 0, 0, 0, 0, 0),
        ("Toys", 2023, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_duplicate_product_names_are_reported_with_combined_sales(run):
    names = ["Tea", " tea", "TEA", "Jam", " NULL ", "null"]
    products = [
        make_product(key, name, price="8" if key else "9")
        for key, name in enumerate(names)
    ]
    sales = add_row_ids(
        [(1, 0, 1, 1, "9"), (1, 1, 1, 1, "8"), (1, 1, 1, 1, None), (1, 3, 1, 1, "8")]
    )
    assert run(
        cleaning.repeated_products, base_products=products, base_sales=sales
    ) == [("tea", 0, 3, 2, 3, 17)]


def test_categories_are_standardized_to_most_frequent_spelling(run):
    products = [
        make_product(key, category=name)
        for key, name in enumerate(["Home", "Home", "HOME ", " NULL ", None])
    ]
    sales = add_row_ids([(1, 0, 1, 1, "5"), (1, 2, 1, 2, "7"), (1, 3, 1, 4, "1")])
    actual = run(
        cleaning.revenue_by_standard_category, base_products=products, base_sales=sales
    )
    assert actual == [(None, 1, 2, 1, 4), ("Home", 2, 3, 12, 3)]


def test_proposes_lookup_entries_for_new_spellings_of_known_cities(run):
    stores = add_row_ids(
        (None, city, None)
        for city in ["Alton", "Altom", "Altom", " ALTON", "Brook", "Zed"]
    )
    lookup = add_row_ids(
        [("Alton", "Alton"), ("Brok", "Brook"), ("brok", "Brook"), ("Broo", "Broome")]
    )
    assert run(
        cleaning.city_lookup_proposals, base_stores=stores, cities_lookup=lookup
    ) == [
        (" ALTON", "Alton", 1, 1),
        ("Altom", "Alton", 1, 2),
        ("Brook", "Brook", 2, 1),
    ]


def test_dimension_changes_are_counted_against_state_before_each_delivery(run):
    monday = day("2024-01-01")
    friday = day("2024-01-05")
    feed = [
        (monday, *make_product(1, "Tea", price="7")),
        (monday, *make_product(1, "Tea", price="9")),
        (monday, *make_product(2, "Jam", price="3")),
        (friday, *make_product(1, None, price="9")),
        (friday, *make_product(2, "Jelly", price="3")),
    ]
    base_products = [make_product(1, "Tea", price="8")]
    actual = run(
        deliveries.dimension_changes,
        base_products=base_products,
        feed_products=add_row_ids(feed),
    )
    assert actual == [
        ("dimproduct", monday, "saleprice", 1, 0),
        ("dimproduct", friday, "productname", 2, 1),
    ]


def test_revenue_is_attributed_to_store_region_as_of_sale_date(run):
    week = days("2024-01-01", "2024-01-05")
    move_date = day("2024-01-04")
    actual = run(
        reports.revenue_by_region_of_day,
        base_calendar=make_calendar_rows(week),
        base_stores=[(1, None, None, "North")],
        feed_stores=add_row_ids(
            [(move_date, 1, None, None, "South"), (move_date, 2, None, None, "East")]
        ),
        feed_sales=add_row_ids(
            (move_date, dateid * store, dateid, 1, store, 1, "2")
            for dateid in week
            for store in (1, 2)
        ),
    )
    assert actual == [
        ("East", "East", 2, 4, 2),
        ("North", "North", 3, 6, 3),
        ("South", "North", 2, 4, 2),
    ]
