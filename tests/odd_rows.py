"""Edge-case rows for every feed. All data is synthetic, including the corrupted text and phone numbers."""

from datetime import date

from tests.support import line

INT_MIN = -(2**31)
NAN = float("nan")
PRODUCT, CUSTOMER = "P000000004", "C000000000"

EDGE_CASE_FIELDS = {
    "dt": [
        None,
        "",
        "2025-3-9",
        "2025-02-29",
        "2024-02-29",
        " 2025-03-09",
        "2025-03-09\n",
        "1582-10-10",
        "0000-01-01",
    ],
    "order_ts": [
        None,
        "2025-03-09 24:00:00",
        "2025-03-09 23:59:60",
        "31-03-2025 23:59",
        "1969-12-31 23:30:01",
    ],
    "quantity": [
        None,
        "two",
        " Two",
        "+3",
        "\t4\n",
        "1e2",
        "7.0",
        "2147483648",
        str(INT_MIN),
        "0000000000007",
        "٣",
    ],
    "unit_price": [
        "NaN",
        "Infinity",
        "1e999",
        "1e308",
        "5d",
        "0x10",
        ".5",
        "5.",
        "$-$2",
        "1_000",
        "-0",
        "\x015",
    ],
    "discount_pct": [None, "%", "7%", "-5", "%1%1%0", "1E1"],
    "tax_amount": [None, "Rs. 5", "1,50", "1.2.3", "--1", "9" * 400],
    "unit_price_currency": [None, "", " sgd ", "\tUSD", "eur", "EUR "],
    "channel": [None, "", "Website", "wéb", "we"],
    "coupon_code": ["", "  ", " FÊTE10 ", 'say "hi",\nthen \\ go', "😀"],
    "customer_id": [None, "", "twin", "late"],
    "product_id": [None, "", "twin", "late"],
}


def _make_order_lines() -> list[dict]:
    valid_ids = {"customer_id": CUSTOMER, "product_id": PRODUCT}
    field_cases = [
        line(f"odd-{field}", str(item_seq), **(valid_ids | {field: value}))
        for field, values in EDGE_CASE_FIELDS.items()
        for item_seq, value in enumerate(values, start=1)
    ]
    keys = [
        (None, None),
        (None, "1"),
        ("k", None),
        ("k", "1"),
        ("k", "01"),
        ("k", "5"),
        ("", ""),
    ]
    key_cases = [
        line(*key, **valid_ids, quantity=quantity)
        for key in keys
        for quantity in (None, "3", "1")
    ]
    date_change_cases = [
        line("moved", **valid_ids, dt="2025-06-30", landed_on=date(2024, 11, 1)),
        line("moved", **valid_ids, dt="2024-10-05", landed_on=date(2025, 4, 1)),
        line("moved", **valid_ids, dt=None, landed_on=date(2025, 9, 1)),
        line("dated", **valid_ids, dt=None, landed_on=date(2024, 11, 1)),
        line("dated", **valid_ids, landed_on=date(2025, 9, 1)),
    ]
    return [
        *field_cases,
        *key_cases,
        *date_change_cases,
        line("twins", customer_id="twin", product_id="twin"),
    ]


def _make_product(product_id, brand_code="toy1", **overrides) -> dict:
    return {
        "product_id": product_id,
        "category_code": "toy",
        "brand_code": brand_code,
        **overrides,
    }


EDGE_CASE_ROWS = {
    "raw_order_items": _make_order_lines(),
    "raw_brands": [
        ("TOY-1", " One\t", "TOYS"),
        ("TOY1!", None, "BOOKS"),
        ("@@", " Blank ", "TOY"),
        ("lower", "Lower", "TOY"),
        ("LOST", "Lost", "Books"),
        (None, None, None),
    ],
    "raw_category": [
        ("TOY", "Toys"),
        ("TOY", None),
        (" toy", "Padded"),
        ("", ""),
        (None, None),
    ],
    "raw_products": [
        _make_product(
            "twin",
            weight_grams="g2g5",
            length_cm="1e39",
            rating_count=INT_MIN,
            width_cm=NAN,
        ),
        _make_product(
            "twin", weight_grams=" -7 ", length_cm=",5", color="Blu😀", width_cm=0.0
        ),
        _make_product("", "", material="Coton ", color=""),
        _make_product("lower", "lower", material="cotton", weight_grams="99999999999g"),
        _make_product("lost", "lost", category_code=None),
        {},
    ],
    "raw_customers": [
        ("twin", "555 0100 123", "IN", "India", "MH"),
        ("twin", None, "CA", "Canada", "IL"),
        ("twin", None, "CA", "Canada", "IL"),
        ("", "", None, "india", "MH"),
        ("chain", "5550100123", None, None, None),
        ("tie", "Not Available", "US", "United States", "WA"),
        ("tie", None, "AU", "Australia", "WA"),
        (None, "5550100123", None, None, None),
    ],
    "raw_calendar": [
        ("29-02-2024", None, "thursDAY  x-y", 1, INT_MIN),
        ("10-10-1582", 1582, " sunday", None, 0),
        ("9-3-2025", 2025, "", 1, 10),
        (None, None, None, None, None),
    ],
    "brand_updates": [
        ("NEW", "One", "TOY", 7),
        ("NEW", "Two", "TOY", 7),
        ("NEW", None, None, 9),
    ],
    "product_updates": [
        _make_product("late", batch_no=7),
        _make_product("twin", width_cm=NAN, batch_no=7),
    ],
    "customer_updates": [
        ("late", "5550100999", "SG", "Singapore", "SG", 7),
        ("chain", "555-0100-999", None, None, None, 7),
        ("chain", "5550100123", None, None, None, 9),
        ("late", None, None, None, None, 12),
        ("late", None, None, None, None, 12),
    ],
    "calendar_updates": [
        ("29-02-2024", 2024, "Thursday", 1, 9, 7),
        (None, None, None, None, None, 7),
    ],
    "exchange_rates": [
        (" usd", date(2025, 3, 9), 80.0, 2),
        ("USD", date(2025, 3, 9), 81.0, 2),
        ("USD", date(2025, 3, 9), 99.0, None),
        ("USD", date(2025, 3, 9), NAN, 3),
        ("SGD", date(2025, 3, 9), float("inf"), 1),
        ("INR", date(2025, 1, 1), 2.0, 1),
        ("", date(2025, 1, 1), 5.0, 1),
        (None, None, 1.0, 1),
    ],
    "erasure_requests": [
        (-1, "twin"),
        (-2, "twin"),
        (-3, ""),
        (-4, None),
        (-5, "late"),
        (-6, "CHAIN"),
    ],
    "product_csv_lines": [
        ("odd.csv", 3, None),
        ("odd.csv", 4, " \t"),
        ("odd.csv", 7, "P0,the header,whatever it says"),
        ("odd.csv", 8, ",,,,,,,,,,,"),
        ("odd.csv", 9, '"",b,c,d,e,f,g,h,i,1,2,3'),
        ("odd.csv", 10, '"a,b", b ,c,d,e,f,g,h,i,"1.5",NaN,3'),
        ("odd.csv", 11, "#a,b,c,d,e,f,g,h,i,1,2,2147483648"),
        ("odd.csv", 12, "a,b,c,d,e,f,g,h,i,1,2,3,"),
        ("odd.csv", 13, "alone"),
        ("header only.csv", 1, "product_id"),
    ],
}
