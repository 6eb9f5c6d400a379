"""Generators for small input tables that cover edge cases and data quality issues.

All values are synthetic, and many are deliberately malformed. Keys have low cardinality, which produces ties,
duplicates, conflicting records, orphaned foreign keys and one hot key with about a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from lintel.schema import INPUT_SCHEMAS, TEXT_COLUMNS
from tests.helpers import make_arrow_table

BLANK_VALUES = [None, "", "  "]
COUNTRIES = ["Norland", "Calvéria", "South-Quell"]
CITIES = ["Avon", "Saint-Orve", "O'belwyk (North)", "Заречье", "Ab"]
NEIGHBORHOODS = ["Centre", "Old Town", "青葉台", "St.Mor, West"]
CATEGORIES = {
    "property_type": ["house", "apt", "studio"],
    "condition": ["good", "needs work"],
    "heating_type": ["gas", "heat pump"],
    "parking": ["YES", "NO"],
    "energy_rating": list("ABCDEFG"),
}
DIRTY_VALUES = {
    "property_type": ["Apt.", "\thouse"],
    "city": [
        "Avonn",
        "Aovn",
        "A",
        "saint\xa0orve",
        "x=y`z_w",
        "\U0001f3e0 ville",
        "Ａvon",
    ],
    "neighborhood": ['say "hi"\nagain', "long advert " * 300],
    "surface_m2": [
        "19.6",
        "1000.4",
        "20",
        "85 m2",
        "NaN",
        "85d",
        "1.2e2",
        ".5e2",
        "1e999",
        "-0",
        "70\n",
        "٧٠",
    ],
    "num_rooms": [
        "2.5",
        "+3",
        "10.4",
        "10.5",
        "two",
        "1e1",
        "-0.5",
        "99999999999",
        "1e30",
        "1e-999999999",
    ],
    "floor": ["-1", "31", "0.49"],
    "year_built": ["1849.5", "2026.5", "2999"],
    "price": [
        "USD 1,234.50",
        "1E5",
        "$100",
        "100 usd",
        "-5",
        "0",
        "POA",
        "£9,000",
        "€5 EUR",
        "250K",
        "2e5",
        "9" * 400,
    ],
    "listing_date": [
        "03/04/2025",
        "25/03/2025",
        "05-mAr-2025",
        "05-Foo-2025",
        "2025-02-30",
        "2025-03-05T23:40:00.5-05:00",
        "2025-03-05 25:00:00",
        "2026-07-01",
        "0000-01-01",
        "1582-10-10",
        "2025",
        "05.03.2025",
        "2025/03/05",
    ],
    "parking": ["true", "0", "False ", "Y"],
    "energy_rating": ["a+", "pending"],
}


def write_tables(output_dir, tables):
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "raw_listings": _with_duplicates(
            rng, [_random_version(rng, datetime(2026, 3, 31), 900) for _ in range(600)]
        ),
        "listing_updates": _with_duplicates(
            rng,
            [
                _random_update(rng, update_id)
                for update_id in rng.sample(range(999), 500)
            ],
        ),
        "listing_files": [_random_delivery(rng, file_id) for file_id in range(-1, 11)],
        "mart_facts": _with_duplicates(
            rng, [_random_fact(rng, key) for key in range(1500)]
        ),
        "mart_properties": _with_duplicates(
            rng, [_random_property(rng, key) for key in [*range(1450), 7, 8, 9]]
        ),
        "mart_locations": _with_duplicates(
            rng, [_random_location(rng, key) for key in [*range(14), 3, 4]]
        ),
        "mart_dates": _with_duplicates(
            rng, [_random_date_row(rng, key) for key in [*range(190), 5, 6]]
        ),
        "postal_places": [
            _random_place(rng, place_id) for place_id in rng.sample(range(999), 90)
        ],
        "fx_rates": _with_duplicates(
            rng, [_random_exchange_rate(rng) for _ in range(400)]
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 20 + 1)
    return rng.sample(rows, len(rows))


def _maybe_replace(rng, value, replacements, probability=0.04):
    return rng.choice(replacements) if rng.random() < probability else value


def _random_record(rng):
    clean_values = {
        **{name: rng.choice(values) for name, values in CATEGORIES.items()},
        "country": rng.choice(COUNTRIES),
        "city": rng.choice(CITIES),
        "neighborhood": rng.choice(NEIGHBORHOODS),
        "surface_m2": rng.randrange(300, 2000) / 10,
        "num_rooms": rng.randint(1, 6),
        "num_bathrooms": rng.randint(1, 2),
        "floor": rng.randint(0, 9),
        "year_built": rng.randint(1900, 2020),
        "price": _maybe_replace(
            rng,
            rng.randrange(10**7, 9 * 10**7) / 100,
            [95_000, 100_000, 300_000, 600_000],
            0.4,
        ),
        "listing_date": date(2025, 1, 1) + timedelta(rng.randrange(500)),
    }
    record = {
        "listing_id": _maybe_replace(
            rng, str(rng.randrange(400)), [*["77"] * 20, *BLANK_VALUES, " 1", "01"], 0.4
        )
    }
    for name, value in clean_values.items():
        text = _maybe_replace(
            rng, str(value), [str(value).upper(), f" {value} ".lower()], 0.2
        )
        record[name] = _maybe_replace(
            rng,
            _maybe_replace(rng, text, DIRTY_VALUES.get(name, BLANK_VALUES), 0.15),
            BLANK_VALUES,
            0.1,
        )
    return record


def _random_version(rng, end_time, lookback_days):
    return {
        **_random_record(rng),
        "ingestion_timestamp": end_time
        - timedelta(hours=12 * rng.randrange(2 * lookback_days)),
    }


def _random_update(rng, update_id):
    delivered_at = datetime(2026, 4, 1) + timedelta(
        rng.choice([0, 1, 2, 3, 5, 8, 20, 21, 40, 41, 42, 95])
    )
    version = _random_version(
        rng,
        delivered_at + timedelta(_maybe_replace(rng, 0, [9], 0.01)),
        _maybe_replace(rng, 1, [15, 200], 0.4),
    )
    if rng.random() < 0.5:
        version.update(
            price=rng.choice(["95000", "100000"]),
            condition="good",
            heating_type=None,
            energy_rating="C",
        )
    return {
        **version,
        "update_id": update_id,
        "batch_date": delivered_at.date(),
        "is_withdrawn": rng.random() < 0.15,
    }


def _random_delivery(rng, file_id):
    columns = rng.sample([*TEXT_COLUMNS, "note", "price", ""], rng.randint(15, 19))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="\n",
    )
    writer.writerow(rng.choice([name, f" {name.upper()}\t"]) for name in columns)
    for record in (_random_record(rng) for _ in range(max(file_id - 1, 0) * 8)):
        fields = [record.get(name) for name in columns]
        writer.writerow(
            _maybe_replace(
                rng, fields, [fields[:4], [*fields, "surplus", ""], [], ["  "]], 0.2
            )
        )
    content = (
        rng.choice(["", "\ufeff", "\ufeff\n"])
        + buffer.getvalue()[: rng.choice([None, -1])]
    )
    return {
        "file_id": file_id,
        "file_name": rng.choice(["a.csv", "A.csv", "é/[x]*.csv", "", f"{file_id}.csv"]),
        "received_at": datetime(2018, 11, 4, 0, 30, 0, 120)
        + timedelta(rng.randrange(6)),
        "content": (
            content.replace("\n", rng.choice(["\n", "\r\n", "\r"])) if file_id else ""
        ),
    }


def _make_mart_row(rng, **values):
    row = {
        name: _maybe_replace(rng, value, [None], 0.03) for name, value in values.items()
    }
    return {**row, "created_at": datetime(2023, 12, rng.choice([30, 31]))}


def _random_fact(rng, key):
    price = round(rng.lognormvariate(12, 0.08), -3) * _maybe_replace(
        rng, 1, [0.1, 3, 10]
    )
    return _make_mart_row(
        rng,
        listing_key=_maybe_replace(rng, str(key), ["", "77", "é", str(key + 1)]),
        location_key=_maybe_replace(rng, rng.randrange(16), [1], 0.35),
        property_key=_maybe_replace(rng, str(key), ["7", "11"], 0.3),
        time_key=rng.randrange(195),
        price=_maybe_replace(
            rng, price, [0.0, -0.0, -1.0, float("nan"), float("inf"), float("-inf")]
        ),
        surface_m2=_maybe_replace(rng, rng.randint(60, 72), [0, -5, 2**31 - 1]),
    )


def _random_property(rng, key):
    numeric_fields = {
        "num_rooms": rng.randint(2, 3),
        "num_bathrooms": 1,
        "floor": 0,
        "year_built": rng.choice([1950, 2000]),
    }
    categories = {name: rng.choice(values) for name, values in CATEGORIES.items()}
    return _make_mart_row(
        rng,
        property_key=str(key),
        surface_m2=rng.randint(20, 200),
        **numeric_fields,
        **categories,
    )


def _names(rng):
    country_index = rng.randrange(len(COUNTRIES))
    city = rng.choice(CITIES[country_index : country_index + 2])
    return {
        "country": COUNTRIES[country_index],
        "city": city,
        "neighborhood": rng.choice(NEIGHBORHOODS),
    }


def _random_location(rng, key):
    names = {
        name: _maybe_replace(rng, value, [None, ""], 0.1)
        for name, value in _names(rng).items()
    }
    return _make_mart_row(rng, location_key=key, **names)


def _random_date_row(rng, key):
    listing_date = date(2021, 7, 1) + timedelta(
        5 * key + _maybe_replace(rng, 0, [1, 40], 0.2)
    )
    return _make_mart_row(rng, time_key=key, listing_date=listing_date)


def _random_place(rng, place_id):
    names = {
        name: _maybe_replace(rng, value, [f" {value.upper()}", *BLANK_VALUES], 0.15)
        for name, value in _names(rng).items()
    }
    return {
        "place_id": place_id,
        **names,
        "postal_code": rng.choice(["007", "07", "", None, "A1"]),
        "latitude": _maybe_replace(
            rng, 60 + rng.random() / 15, [None, 999.0, float("nan")], 0.2
        ),
        "longitude": rng.choice([-1, 1]) * (180 - rng.random() / 15),
    }


def _random_exchange_rate(rng):
    rate_date = date(2026, 3, 31) - timedelta(rng.randrange(300))
    return {
        "rate_date": rate_date,
        "currency": rng.choice(["USD", "GBP", "usd", "EUR"]),
        "eur_per_unit": _maybe_replace(
            rng, 0.5 + rng.random(), [None, 0.0, float("nan"), float("inf")], 0.2
        ),
        "published_at": datetime(
            rate_date.year, rate_date.month, rate_date.day, rng.choice([16, 17])
        ),
    }
