"""Small input tables covering boundary conditions. All data, including the corrupted text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, nan

from riskloom.schemas.credit import (
    DEBT_RATIO,
    DEPENDENTS,
    FEATURES,
    INCOME,
    LABEL,
    RECORD_SCHEMA,
    UTILIZATION,
)

HEADER = ",".join(["Unnamed: 0", *list(RECORD_SCHEMA)[1:]])

BASE_CUSTOMER = {
    "Tenure": 9.0,
    "CityTier": 1.0,
    "WarehouseToHome": 17.0,
    "HourSpendOnApp": 2.5,
    "NumberOfDeviceRegistered": 4.0,
    "SatisfactionScore": 3.0,
    "NumberOfAddress": 2.0,
    "Complain": 1.0,
}


def make_timestamp(hours):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_borrower(number, **changes):
    values = [
        number / 40,
        20 + number % 60,
        number % 3,
        number % 7 / 5,
        900.0 + 37 * number,
        number % 11,
        0,
        1,
        0,
        2.0,
    ]
    return {
        "id": number,
        LABEL: int(number % 4 == 0),
        **dict(zip(FEATURES, values)),
        **changes,
    }


def csv_line(number, **changes):
    return ",".join(str(value) for value in make_borrower(number, **changes).values())


def make_csv_file_rows(file_name, hours, lines, first_line_no=1):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "delivered_at": make_timestamp(hours),
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first_line_no)
    ]


def make_batch_item(**changes):
    return {
        field.lower(): value for field, value in {**BASE_CUSTOMER, **changes}.items()
    }


def make_request_body(**changes):
    return json.dumps({**BASE_CUSTOMER, **changes})


def make_request(number, body, **changes):
    return {
        "request_id": number,
        "sent_at": make_timestamp(number * 0.7),
        "customer_id": number % 5,
        "body_text": body,
        **changes,
    }


def make_batch_request(number, customers, customer_ids=None, threshold=None):
    metadata = {
        "batch_id": number,
        "sent_at": make_timestamp(number * 5),
        "threshold": threshold,
    }
    return {**metadata, "customers": customers, "customer_ids": customer_ids}


BORROWERS = [
    *(make_borrower(number) for number in range(60)),
    *(
        make_borrower(100, age=age)
        for age in (None, -1, 17, 18, 24, 25, 34, 35, 64, 65, 120, 121, 201)
    ),
    *(make_borrower(101, **{LABEL: label}) for label in (None, -1, 2)),
    *(
        make_borrower(102, **{name: value})
        for name in (UTILIZATION, DEBT_RATIO, INCOME, DEPENDENTS)
        for value in (None, nan, inf, -inf, -3.0, 0.0, 1e9)
    ),
    *[make_borrower(103, id=None)] * 5,
    *[make_borrower(104)] * 30,
    {},
]

CSV_LINES = [
    *make_csv_file_rows(
        "a.csv", 5, [HEADER, *map(csv_line, range(40)), csv_line(3, monthlyincome="NA")]
    ),
    *make_csv_file_rows(
        "b +%ü.csv",
        2,
        [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER + "\r",
            csv_line(1, monthlyincome=1) + "\r",
            "",
            " \t\r",
            HEADER,
            csv_line(50) + ",",
            csv_line(51).replace(",", ";"),
            "52,0,0.5",
            "," * 11,
            *(
                csv_line(53, id=text)
                for text in ("", "NA", "9223372036854775808", "-5", "1.0")
            ),
            *(
                csv_line(54, age=text)
                for text in (
                    ' "41" ',
                    "+41",
                    "41.0",
                    "4e1",
                    "2147483648",
                    "na",
                    "4 1",
                    "17",
                )
            ),
            *(
                csv_line(55, monthlyincome=text)
                for text in (
                    '"4,200"',
                    '"12',
                    '1"2"',
                    '" 7.5 "',
                    '""',
                    '"NA"',
                    "1e3",
                    ".5",
                    "5.",
                    "1e999",
                    "NaN",
                    "1d",
                )
            ),
            csv_line(56, debtratio="x", numberofdependents="y"),
            *(csv_line(57, **{LABEL: label}) for label in ("", "2", "-1")),
        ],
    ),
    *make_csv_file_rows(
        "B.csv",
        5,
        [
            HEADER.replace("Unnamed: 0", '"id"'),
            csv_line(2, age=77),
            csv_line(60, id=""),
        ],
    ),
    *make_csv_file_rows("header-only.csv", 1, [HEADER]),
    *make_csv_file_rows("headless.csv", 9, [csv_line(5, age=88)], first_line_no=2),
    *make_csv_file_rows(
        "other.csv",
        3,
        [
            ',"a,b", UNNAMED_x ,c,d,e',
            "1,2,3,NA,x,1",
            "1,2.5,3,,4,99999999999999999999",
            "1,2",
        ],
    ),
]

SCORES = [
    {
        "case_id": case_id,
        "model_name": name,
        "holdout": holdout,
        "age_group": group,
        "defaulted": label,
        "score": score,
    }
    for holdout in ("valid", "test", "Valid", None)
    for name, cases in {
        "tied": [
            (n % 3 // 2, n % 5 / 4, ["18-24", "65+", None, ""][n % 4])
            for n in range(37)
        ],
        "smooth": [
            (int(n * 7 % 10 < n / 6), n / 50, "25-34" if n % 2 else "35-44")
            for n in range(51)
        ],
        "constant": [(n % 2, 0.5, "18-24") for n in range(6)],
        "no_defaults": [(0, 1.0, "65+"), (0, 0.0, None), (0, -0.0, None)],
        "only_defaults": [(1, n / 20, "65+") for n in range(5)],
        "unusable": [
            (1, nan, ""),
            (None, None, ""),
            (0, inf, ""),
            (0, -0.1, ""),
            (None, 0.5, ""),
            (2, 1.0, ""),
        ],
        f"only_{holdout}": [(1, 1.0, "65+"), (0, 0.2, "65+")],
    }.items()
    for case_id, (label, score, group) in enumerate(cases)
]

EDGE_CASE_CUSTOMERS = [
    {},
    {"Tenure": -5.0, "OrderCount": 4.0},
    {"Tenure": 0.0, "OrderCount": 0.0, "CashbackAmount": 50.0},
    {"OrderCount": 6.0, "CashbackAmount": 90.0, "CouponUsed": 2.0},
    {
        "OrderCount": -2.0,
        "CashbackAmount": nan,
        "EngagementScore": 0.0,
        "AvgOrdersPerMonth": inf,
    },
    {"CityTier": 2.5, "SatisfactionScore": 5.0, "Complain": -2.0},
    {"Tenure": 4000.0},
    {"Complain": -1.0},
    {"Complain": -1.0, "SatisfactionComplainRatio": 2.0},
    {"CityTier": 3.01},
    {"SatisfactionScore": 0.99, "Complain": -1.0},
    {"WarehouseToHome": None},
    {"HourSpendOnApp": nan},
    {"NumberOfAddress": -inf},
]

EDGE_CASE_BODIES = [
    *(make_request_body(**changes) for changes in EDGE_CASE_CUSTOMERS),
    *(
        make_request_body(Tenure=value)
        for value in (
            " 7 ",
            "1e1",
            "",
            "2,5",
            "NaN",
            "1f",
            "0x10",
            True,
            [1],
            {"Tenure": 1},
            "три",
        )
    ),
    make_request_body(Comment="x" * 50_000, Previous={"CityTier": 9}),
    make_request_body().replace("9.0", "1e999"),
    make_request_body().replace("9.0", "09"),
    make_request_body().replace("Tenure", "tenure"),
    make_request_body().replace('"', "'"),
    make_request_body().replace(", ", ",\n\t") + "\n",
    make_request_body()[:-1] + ', "CityTier": 3}',
    make_request_body()[:-1] + ', "CityTier": null}',
    make_request_body()[:-1] + ', "Unlisted": 1}',
    make_request_body()[:-1] + ",}",
    make_request_body()[:-1] + r', "Comment": "\q"}',
    make_request_body()[:-1],
    make_request_body() + " trailing",
    make_request_body() + make_request_body(),
    make_request_body() + "," + make_request_body(),
    make_request_body() + "]}",
    make_request_body() + ",{}]}",
    f"[{make_request_body()}]",
    "Tenure=4&CityTier=2",
    *("{}", "[]", "null", "5", '""', " ", "", None),
]

REQUESTS = [
    *(
        make_request(n, body, caller_name=["web", "Web", "café", None][n % 4])
        for n, body in enumerate(EDGE_CASE_BODIES)
    ),
    *(
        make_request(100 + n, make_request_body(), threshold=threshold)
        for n, threshold in enumerate((0.0, 1.0, 0.9, -0.1, 1.1, nan, inf))
    ),
    make_request(110, "", threshold=2.0),
    make_request(111, make_request_body(Complain=-1), threshold=2.0),
    make_request(112, make_request_body(), customer_id=None),
    make_request(113, make_request_body(), customer_id=9),
    *(
        make_request(
            number,
            make_request_body(Tenure=number),
            customer_id=999,
            sent_at=make_timestamp(24),
        )
        for number in (115, 114)
    ),
    *[
        make_request(
            116, make_request_body(), customer_id=999, sent_at=make_timestamp(23.9999)
        )
    ]
    * 20,
]

BATCHES = [
    *(
        make_batch_request(
            n,
            [
                make_batch_item(),
                make_batch_item(**changes),
                make_batch_item(Tenure=30.0),
            ],
        )
        for n, changes in enumerate(EDGE_CASE_CUSTOMERS)
    ),
    *(
        make_batch_request(20 + n, [make_batch_item(), make_batch_item()], ids)
        for n, ids in enumerate(([], [1], [1, 1], [1, None], [1, 2, 3]))
    ),
    *(
        make_batch_request(30 + n, [make_batch_item()], [1, 2][: 1 + n % 2], threshold)
        for n, threshold in enumerate((0.0, nan, 1.0, 1.5))
    ),
    make_batch_request(40, None, [1]),
    make_batch_request(41, []),
    make_batch_request(42, [], [1]),
    make_batch_request(
        43, [make_batch_item(), None, make_batch_item(CityTier=0.0)], [1, 2, 3]
    ),
    make_batch_request(44, [make_batch_item(Complain=-1.0)] * 2, [8, 9]),
    *[
        make_batch_request(
            45,
            [make_batch_item(Tenure=n / 30, Complain=n % 3 - 1.0) for n in range(1001)],
            list(range(1001)),
            0.6,
        )
    ]
    * 3,
]

TIMINGS = [
    {
        "call_id": n,
        "started_at": make_timestamp(n),
        "model_version": version,
        "batch_size": 1 + n % 2,
        "duration_ms": duration,
    }
    for n, (version, duration) in enumerate(
        (version, duration)
        for version in ("1.0.0", None)
        for duration in (
            None,
            nan,
            inf,
            0.0,
            2.0,
            2.0,
            2.0,
            3.5,
            4.0,
            9.0,
            12.0,
            60_000.0,
            -1.0,
        )
    )
] * 2

MODEL_TERMS = [
    {
        "model_version": version,
        "term_no": term_no // 2,
        "feature_name": name,
        "weight": weight,
    }
    for version, weights in {
        "1.0.0": {
            "Tenure": -0.09,
            "SatisfactionComplainRatio": -0.2,
            "(intercept)": 0.4,
            "Unlisted": 5.0,
            "tenure": 5.0,
            "Complain": 0.9,
            "AvgOrdersPerMonth": 0.3,
            "AvgCashbackPerOrder": -0.05,
            "EngagementScore": 0.01,
            "CouponUsed": 0.1,
        },
        "2.0.0": {"CityTier": -0.5, "OrderCount": 0.2},
        "flat": {"(intercept)": 0.0},
    }.items()
    for term_no, (name, weight) in enumerate(weights.items())
]

_PROFILES = [
    *(make_batch_item(**changes) for changes in EDGE_CASE_CUSTOMERS),
    make_batch_item(OrderCount=1e308, Tenure=1e-9),
    {},
]

TABLES = {
    "credit_raw": BORROWERS,
    "credit_csv_lines": CSV_LINES,
    "credit_applications": [
        {**row, "application_id": n, "submitted_at": make_timestamp(n)}
        for n, row in enumerate(BORROWERS)
    ],
    "bureau_scores": SCORES,
    "customer_features": [
        {**profile, "customer_id": customer_id}
        for customer_id, profile in enumerate(_PROFILES)
    ],
    "predict_requests": [*REQUESTS, *REQUESTS[:10]],
    "batch_requests": [*BATCHES, *BATCHES[:10]],
    "inference_timings": TIMINGS,
    "model_terms": MODEL_TERMS,
}
