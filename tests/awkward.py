"""Small edge-case tables. All content, including corrupted text, is synthetic test data.

Both source and target have duplicate keys, any column can be null, values sit on rule boundaries,
and one key has enough rows in each table to be treated as a hot key.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import UTC, datetime, timedelta
from math import inf, nan

from tallybridge import model
from tallybridge.plans.quality.orders import CUSTOMER, LINEITEM, ORDERS

HOT_MATERIAL = "000777"
HOT_CUSTOMER = "0777"
HOT_ROWS = 2600

EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "0",
    "000",
    "7",
    "ab-1",
    "AB-1",
    " AB-1",
    "é1",
    "É1",
    "\U0001f600",
    "￮",
]
TYPES = [
    *model.MATERIAL_TYPES,
    "FERT",
    "FERT",
    "ROH",
    None,
    "",
    "  ",
    "fert",
    "ROH ",
    "ZALT",
]
WEIGHT_TEXTS = [
    *(
        "4.750",
        "4.75",
        " 4.75 ",
        "\t4.75\n",
        "4,750",
        "4.75 kg",
        "4.750-",
        "4.75E+00",
        "+.5",
        "6e",
    ),
    *(
        "5.",
        "-0",
        "0",
        "",
        " ",
        "- 3",
        "0x1F",
        "NaN",
        "inf",
        "1d",
        "1e400",
        "-1e400",
        "\xa04.75",
    ),
    *("٤", ".", "4750", "1,204.000", "0.00000000000000000000001", None),
]
WEIGHTS = [
    4.75,
    4.75,
    4.8,
    4.0,
    -4.75,
    4750.0,
    0.00475,
    0.5,
    5.0,
    6.0,
    0.0,
    -0.0,
    inf,
    -inf,
    None,
]
DATES = [
    *(
        "2024-01-31",
        "2024-02-29",
        "2023-02-29",
        "2023-11-05",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "9999-12-31",
        "2024-1-5",
        "2024-01-31\n",
        " 2024-01-31",
        "31.01.2024",
    ),
    *("20240131", "2024-01-31 00:00:00", "31.02.2024", "", None),
]
TEXTS = [
    *(
        "Größe café",
        "Ventil «Б» 弁",
        'Pipe 1/2" ; "long"',
        "back\\slash\\",
        "two\nlines\r\n",
        "\\N",
    ),
    *("A description that runs on well past forty code points \U0001f527", "tab\there"),
    *("Do not use", "", "   ", "\xa0", "null", None),
]
PLACES = [
    *(("DE", "Ulm"), (" de", "ULM "), ("NA", "Åre")),
    *(("USA", "Ulm"), (None, "Ulm"), ("D\xa0", "")),
]
START = datetime(2025, 3, 16, tzinfo=UTC)
LAGS = [-9000, -300.000001, -300, -1, 0, 0.5, 45, 45, 3600, 3600.000001, 90_000]


def generate_tables(seed: int) -> dict[model.Table, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        **_generate_material_tables(rng),
        **_generate_customer_tables(rng),
        **_generate_change_feeds(rng),
        **_generate_order_tables(rng),
    }
    tables[model.EXTRACT_LINES] = _generate_extract_lines(rng, tables)
    for table, rows in tables.items():
        if table in model.MASTER_TABLES:
            rows.append((None,) * len(table.columns))
        rows += rng.sample(rows, len(rows) // 15)
        rng.shuffle(rows)
    return {**tables, model.DQ_RULES: _generate_rules()}


def _generate_material_row(
    rng: random.Random, matnr: str | None, weights: list
) -> tuple:
    groups = ["G1", "G1", "G2", "", None]
    units = ["EA", "KG", "KG", " ", None]
    codes = (TYPES, ["M", "M", "C", None], groups, units)
    return (matnr, *map(rng.choice, codes), rng.choice(weights), rng.choice(DATES))


def _corrupt_text(rng: random.Random, text: str | None) -> str | None:
    if text is None:
        return rng.choice(TEXTS)
    variants = [text, text, text[:40], text.upper(), f" {text}\xa0", text + "x", None]
    return rng.choice(
        [*variants, unicodedata.normalize("NFD", text), text.encode().decode("latin-1")]
    )


def _generate_material_tables(rng: random.Random) -> dict:
    material_keys = [
        f"{n:06d}" for n in range(0, 900, 3) if n != int(HOT_MATERIAL)
    ] + EDGE_CASE_KEYS
    missing_keys = {*material_keys[20:75], *rng.sample(material_keys, 30)} - {None}
    source = [
        _generate_material_row(rng, key, WEIGHT_TEXTS)
        for key in material_keys + rng.sample(material_keys, 30)
    ]
    target = [
        (
            _generate_material_row(rng, row[0], WEIGHTS)
            if rng.random() < 0.4
            else (*row[:5], 4.75, row[6])
        )
        for row in source
        if row[0] not in missing_keys
    ]
    key_variants = ["60", " 000063", "66", "066 ", "Ab-1", "00", "009999"]
    target += [_generate_material_row(rng, key, WEIGHTS) for key in key_variants]
    for _ in range(HOT_ROWS):
        source.append(
            _generate_material_row(rng, HOT_MATERIAL, ["4.75"] * 900 + ["4,7", None])
        )
        target.append(
            _generate_material_row(rng, HOT_MATERIAL, [4.75] * 900 + [4.8, None])
        )

    def generate_description() -> str | None:
        base = rng.choice(TEXTS)
        return f"{base} {rng.randrange(25)}" if base and rng.random() < 0.8 else base

    def generate_plant_row(matnr: str | None, plants: list) -> tuple:
        return (
            matnr,
            *map(rng.choice, (plants, ["PD", "VB", "", None], [*"EEFXQe", "", None])),
        )

    foreign_keys = [*material_keys, "555555", "0000060"]
    text_rows = [
        (
            rng.choice(foreign_keys),
            rng.choice([*"EEDe", "", None]),
            generate_description(),
        )
        for _ in range(450)
    ]
    plant_rows = [
        generate_plant_row(rng.choice(foreign_keys), [*"ABCDEF", "", None])
        for _ in range(700)
    ]
    hot_text_rows = [(HOT_MATERIAL, "E", rng.choice(TEXTS)) for _ in range(HOT_ROWS)]
    return {
        model.SRC_MARA: source,
        model.MARA: target,
        model.SRC_MAKT: text_rows[:420] + hot_text_rows,
        model.MAKT: [
            (*row[:2], _corrupt_text(rng, row[2]))
            for row in text_rows[40:] + hot_text_rows[:3]
        ],
        model.SRC_MARC: [
            *plant_rows[:650],
            ("1", "23", "PD", "E"),
            (HOT_MATERIAL, "A", "PD", "E"),
        ],
        model.MARC: [
            *(
                row if rng.random() < 0.8 else generate_plant_row(row[0], [row[1]])
                for row in plant_rows[80:]
            ),
            *(generate_plant_row(HOT_MATERIAL, ["A"]) for _ in range(HOT_ROWS)),
            ("12", "3", "PD", "E"),
        ],
    }


def add_typos(
    rng: random.Random, name: str, num_edits: int, alphabet: str = "aeö\U0001f600"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to ``name``."""
    for _ in range(num_edits):
        pos, (removed, added) = rng.randint(0, len(name)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        name = name[:pos] + rng.choice(alphabet) * added + name[pos + removed :]
    return name


def _generate_customer_tables(rng: random.Random) -> dict:
    source, target = [], []
    name = ""
    for number in range(260):
        if number % 5 == 0:
            name = rng.choice(
                ["Müller Tools GmbH", "Walk-in", "AB", "Nordic Glass & Paper AB"]
            )
            name, location = add_typos(rng, name, rng.choice([0, 6])), rng.choice(
                PLACES
            )
        name = add_typos(rng, name, rng.choice([0, 1, 1, 2]))
        source.append(
            (f"{number:04d}", rng.choice([name] * 9 + [None, " "]), *location)
        )
        if rng.random() < 0.6:
            target.append(
                (
                    f"{number:04d}",
                    rng.choice([name, name.upper(), f" {name}"]),
                    *location,
                )
            )
        else:
            target.append(
                (f"9{number:03d}", add_typos(rng, name, rng.randrange(4)), *location)
            )
    for rows in (source, target):
        rows += [
            (number, add_typos(rng, name or "", 1), country, city)
            for number, name, country, city in rng.sample(rows, 40)
            for _ in range(rng.randint(1, 3))
        ]
        rows += [(key, "Walk-in", "DE", "Ulm") for key in rng.sample(EDGE_CASE_KEYS, 8)]
        rows += [
            (HOT_CUSTOMER, "Walk-in", *rng.choice(PLACES)) for _ in range(HOT_ROWS)
        ]
    return {model.SRC_KNA1: source, model.KNA1: target}


def _generate_change_feeds(rng: random.Random) -> dict:
    material_keys = (
        [f"{n:06d}" for n in range(0, 240, 2)] + EDGE_CASE_KEYS + [HOT_MATERIAL] * 70
    )

    def generate_change(
        matnr: str | None, weights: list, event_time: datetime
    ) -> tuple:
        op = rng.choice([*"IIUUUUUD", "u", "X"])
        valid_row = (matnr, "FERT", "M", "G1", "EA", weights[0], DATES[0])
        row = rng.choice([valid_row, _generate_material_row(rng, matnr, weights)])
        delay = timedelta(seconds=rng.choice([-5, 1, 1, 1, 86_400, 86_400.000001]))
        return (
            op,
            *((matnr, *[None] * 6) if op == "D" else row),
            event_time,
            event_time + delay,
        )

    source, target = [], []
    for change_id in rng.sample(range(1000), 600):
        matnr = rng.choice(material_keys)
        source_time = START + timedelta(
            hours=6 * rng.randint(-20, 20), microseconds=rng.randint(-1, 1)
        )
        source.append((change_id, *generate_change(matnr, WEIGHT_TEXTS, source_time)))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4])):
            source_change_id = rng.choice([change_id] * 12 + [None, -1])
            target_time = source_time + timedelta(seconds=rng.choice(LAGS))
            target.append(
                (
                    5_000_000_000 - len(target),
                    source_change_id,
                    *generate_change(matnr, WEIGHTS, target_time),
                )
            )
    return {model.SRC_MARA_CHANGES: source, model.MARA_CHANGES: target}


def _generate_extract_lines(rng: random.Random, tables: dict) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return ""
        skip_quoting = value and not set(value) & set('";') and rng.random() < 0.8
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    lines = []
    for target, source in model.SOURCE_OF.items():
        records = [
            row for row in tables[source] if row[0] not in (HOT_MATERIAL, HOT_CUSTOMER)
        ]
        for suffix in ("b", "B", "é"):
            file_name = f"{target.name}_{suffix}.csv"
            lines.append((file_name, 1, target.label, ";".join(target.columns).upper()))
            for line_no in range(2, 60):
                key, *rest = rng.choice(records)
                key = rng.choice([key, key, f"NEW{line_no % 7}"])
                line = ";".join(map(format_csv_field, (key, *rest)))
                malformed = ["", f"{line};", line.partition(";")[2]]
                malformed += [f'"{line}', f'{line}"x', f' "{line}']
                lines.append(
                    (
                        file_name,
                        line_no,
                        target.label,
                        rng.choice([line] * 20 + malformed),
                    )
                )
    lines += [
        ("stray.csv", n, name, "")
        for n, name in enumerate(["NOTES", "NOTES", "mara"], 1)
    ]
    return [
        *lines,
        ("only_header.csv", 1, "MARA", "x"),
        ("nulls.csv", 7, "MARA", ";;;;;;"),
    ]


def _generate_order_tables(rng: random.Random) -> dict:
    amounts = [1.5, 2.0, 0.0, -1.0, nan, inf, None]
    keys = [*range(12), None]
    return {
        CUSTOMER: [(n, rng.choice(TEXTS), rng.choice(amounts)) for n in range(10)],
        ORDERS: [
            (n, rng.choice(keys), rng.choice([*"FOPf", None])) for n in range(2, 40)
        ],
        LINEITEM: [
            (rng.choice(keys), rng.choice(keys), rng.choice(amounts)) for _ in range(90)
        ],
    }


def _generate_rules() -> list[tuple]:
    rules = [
        ("mara", "not_blank", ["MatKL"], None, None, None),
        ("MARA", "not_blank", ["MATKL"], ["unused"], 3, "nowhere"),
        ("SRC_MARA", "not_blank", ["NTGEW"], None, None, None),
        ("MARC", "in_domain", ["DISMM"], ["PD", None, "it's"], None, None),
        ("MARC", "in_domain", ["DISMM"], [], None, None),
        ("MARC", "in_domain", ["BESKZ"], [None], None, None),
        ("KNA1", "trimmed_length", ["ORT01"], None, 0, None),
        ("MARC", "unique", ["WERKS", "MATNR"], None, None, None),
        ("MAKT", "unique", ["MATNR", "matnr"], None, None, None),
        ("SRC_MARC", "exists_in", ["MATNR", "WERKS"], None, None, "marc"),
        ("MARC", "exists_in", ["MATNR"], None, None, "MAKT"),
        ("MARC", "exists_in", ["MATNR"], None, None, "MARC"),
        # The remaining rules are invalid and cannot be executed.
        ("MARA", "not_blank", ["NTGEW"], None, None, None),
        ("SRC_MARA", "exists_in", ["NTGEW"], None, None, "MARA"),
        ("MARA", "NOT_BLANK", ["MATKL"], None, None, None),
        ("MARA", None, ["MATKL"], None, None, None),
        (None, "unique", ["MATNR"], None, None, None),
        ("MARA ", "unique", ["MATNR"], None, None, None),
        ("DQ_RULES", "unique", ["KIND"], None, None, None),
        ("MARA", "unique", [], None, None, None),
        ("MARA", "unique", None, None, None, None),
        ("MARA", "unique", ["MATNR", None], None, None, None),
        ("MARA", "not_blank", ["MATKL", "MEINS"], None, None, None),
        ("MARA", "in_domain", ["MATKL"], None, None, None),
        ("MARA", "trimmed_length", ["MATKL"], None, None, None),
        ("MARC", "exists_in", ["WERKS"], None, None, "MARA"),
        ("MARC", "exists_in", ["MATNR"], None, None, None),
    ]
    return [
        (n, "Own" if n % 9 else None, f"rule {n % 20}", *rule)
        for n, rule in enumerate(rules)
    ]
