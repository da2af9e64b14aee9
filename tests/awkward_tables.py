"""A small marketplace dataset of edge cases.

All data, including the malformed text and bytes, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelftime import schema

NAN = float("nan")

_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "xxx",
    "NA",
    "10",
    "9",
    "Z",
    "b",
    "été",
    "été",
    "🌿",
    "ﬁn",
]
_EDGE_CASE_NUMBERS = [
    None,
    NAN,
    0.0,
    0.0,
    -999.0,
    -2.0,
    -1.0,
    0.5,
    1.0,
    2.0,
    3.0,
    38.0,
    38.5,
    250.25,
    9999.0,
]
_VALUES_BY_COLUMN = {
    schema.TAGS: [
        None,
        "",
        ",",
        "a, b,,c",
        "Été,de,la",
        "a b",
        "x™,xtm",
        "v1.2,`x`",
        "l'art,",
    ],
    schema.PHRASE: [
        None,
        "",
        "Robe de l'été",
        "a - b/c & d",
        "-",
        "ROBE robe",
        "de la",
        "a_b",
    ],
    schema.DESCRIPTION: [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Chevaux avec robes",
        "L'été, cœur ½ ﬁn € ™",
        'Dit "neuf",\r\nvraiment\\ décorées',
        "DÉCORÉES décorées très très très",
        "notre atelier soutient notre atelier\x1c!",
        "table basse " * 3000 + "finalement",
    ],
    "url_image": [
        None,
        "",
        "a_b__.",
        "s://h/a/b/c/d_1.jpg?v=2",
        "s://h/a/b//",
        "h/a/b/c/d/nan",
    ],
    "taille": [
        None,
        "",
        " ",
        "S",
        "xl",
        "T2",
        "Petit",
        "038",
        "38.5",
        " 38\n",
        "1e2",
        "-1",
    ]
    + ["½", "４２", "38,5", "1d", ".5", "5.", "NaN", "6 ans"],
    "couleur": [None, "Bleu", "bleu", "Écru", "bleu/vert", " rouge  / noir", ""],
    "garantie": [None],
    "wifi": [None, True, False],
    "vintage": [None, True],
    schema.SHOP: ["Grande boutique"] * 8 + _EDGE_CASE_STRINGS,
    **dict.fromkeys(schema.NUMBER_COLUMNS, _EDGE_CASE_NUMBERS),
    "pointure": [None, NAN],
    "nb_images": [0.0],
}


def _generate_listing(rng, unseen_values=()):
    choices = {
        name: _VALUES_BY_COLUMN.get(name, [*_EDGE_CASE_STRINGS, *unseen_values])
        for name in schema.LISTING_COLUMNS
    }
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_labels(rng, train_rows):
    rows = [
        (row["id"], 0 if (row["prix"] or 0) > 1 else rng.randrange(3))
        for row in train_rows[5:]
    ]
    first_id, second_id, third_id = (row["id"] for row in train_rows[:3])
    return (
        rows
        + rows[:9]
        + [(first_id, 0), (first_id, 2), (second_id, None), (third_id, 3), (-77, 1)]
    )


def _generate_feed_events(rng, test_rows):
    events = []
    for event_id in range(60):
        listing = rng.choice(
            [_generate_listing(rng, ["vu en ligne"]), rng.choice(test_rows)]
        )
        changed_at = datetime(2024, 3, 1, 23, 59, 59) + timedelta(
            hours=rng.choice([0, 0, 1, 30, -50])
        )
        listing_id = listing.get("id", rng.choice([0, 0, 1, 2, 500, 501, 502]))
        events.append(
            listing | {"event_id": event_id, "id": listing_id, "changed_at": changed_at}
        )
    return events + events[::7]


def _format_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_records(rng):
    def generate_listing_lines(ids):
        return [
            _format_csv_line([listing_id, *_generate_listing(rng).values()])
            for listing_id in ids
        ]

    header = _format_csv_line(["id", *schema.LISTING_COLUMNS])
    edge_case_values = ["x"] * 9 + ["oui", '"NA"', "TRUE"] + ['""'] * 8
    edge_case_values += [" 12 ", '"12,50"', "1e3", "+.5"]
    malformed_lines = [
        "",
        header,
        "7",
        '"8",court',
        "9" * 20 + ",a",
        "1.0,a",
        ",a",
        "3" + "," * 31,
    ]
    malformed_lines += [
        "4" + "," * 30,
        ",".join(["-5", *edge_case_values]),
        '6,"""a""","a,""",#N/A N/A',
    ]
    label_header = "id,delai_vente"
    files = {
        ("train", "train_a.csv"): [
            header,
            *generate_listing_lines([*range(40), 3]),
            *malformed_lines,
        ],
        ("train", "train_b.csv"): [header],
        ("test", "test_a.csv"): [
            header,
            *malformed_lines,
            *generate_listing_lines(range(15)),
        ],
        ("target", "target_a.csv"): [label_header, *(f"{n},{n % 3}" for n in range(35))]
        + ["", "36", "37,NA", "38,7", "1,2", "2,2", "x,1", "39,1.0", label_header],
        ("target", "target_b.csv"): [label_header, "0,1", "5,1,", "6,2"],
    }
    records = [
        (*file_key, *numbered_line)
        for file_key, lines in files.items()
        for numbered_line in enumerate(lines)
    ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_trials_and_rounds(rng):
    param_grids = {
        1: {"max_depth": [1, 14, 20, None], "min_child_weight": [1, 11]},
        2: {"subsample": [0.1 + 0.2, 1.0, 0.55], "colsample_bytree": [0.1, 0.7]},
        3: {"booster": ["dart", "dart", None], "sample_type": ["weighted", "uniform"]}
        | {"normalize_type": ["tree"], "rate_drop": [0.0, 0.9], "one_drop": [0, 1]}
        | {"skip_drop": [1.0, 0.33]},
    }
    null_params = {name: None for grid in param_grids.values() for name in grid}
    trials, rounds = [], []
    for trial_id in range(45):
        search_id = trial_id % 4
        stage_no = rng.randint(1, min(3, search_id + 1))
        params = {
            name: rng.choice(values) for name, values in param_grids[stage_no].items()
        }
        keys = {"trial_id": trial_id, "search_id": search_id, "stage_no": stage_no}
        trials.append(keys | null_params | params)
        for round_no in rng.sample(
            [0, 1, 2, 11, 12, 13, 250, 4095, 4096, 9000], trial_id % 9
        ):
            losses = rng.choice(
                [[0.9], [0.7, 0.8, 0.9], [0.9, 0.7, 0.8], [0.5] * 5, [1.1, 1.0]]
            )
            rounds.append((trial_id + (trial_id == 44), round_no, losses[::-1], losses))
    return trials, rounds + rounds[::5]


def _generate_tree_nodes(rng):
    def build_subtree(node_no, depth, leaf_scale):
        if depth == 0 or rng.random() < 0.2:
            return [(node_no, None, 0.0, False, rng.uniform(-leaf_scale, leaf_scale))]
        split = rng.choice(schema.NUMBER_COLUMNS), rng.choice([-999.0, 0.5, 2.0, 38.0])
        descendants = build_subtree(
            2 * node_no + 1, depth - 1, leaf_scale
        ) + build_subtree(2 * node_no + 2, depth - 1, leaf_scale)
        return [(node_no, *split, rng.random() < 0.5, 5.0), *descendants]

    model_specs = {"shallow": (1, 0, 0.0), "deep": (2, 6, 0.3)}
    model_specs |= {"dart": (12, 2, 0.2), "unstable": (2, 2, 900)}
    return [
        (name, round_no, class_no, *node, 1 - 0.01 * round_no * (name == "dart"))
        for name, (n_rounds, depth, leaf_scale) in model_specs.items()
        for round_no in range(n_rounds)
        for class_no in range(3)
        for node in build_subtree(0, depth, leaf_scale)
    ]


def _table(rows, column_names):
    def is_int32_column(name):
        return name.endswith(
            ("_no", "delai_vente", "max_depth", "min_child_weight", "one_drop")
        )

    columns = zip(column_names.split(), zip(*rows))
    return pa.table(
        {n: pa.array(v, pa.int32() if is_int32_column(n) else None) for n, v in columns}
    )


def build_edge_case_tables():
    """Return all edge-case tables as Arrow tables, keyed by name."""
    rng = random.Random(7)
    train_rows = [
        {"id": n} | _generate_listing(rng)
        for n in [*range(0, 240, 2), -5, 2**62, 2**62 + 1]
    ]
    test_rows = [{"id": n} | _generate_listing(rng, ["jamais vu"]) for n in range(30)]
    test_rows[2][schema.SHOP] = "Boutique qui ferme"
    fields = [pa.field("id", pa.int64()), *to_arrow_schema(schema.LISTING_FIELDS)]
    trials, rounds = _generate_trials_and_rounds(rng)
    blobs = [None, b"", b"\xef\xbb\xbfa", b"\xe9t\xe9", b"a\xc3", b"\xe2\x82a"]
    blobs += [b"\xed\xa0\x80b\xc0\xaf", "L'été ½\n😊".encode(), b"\xf0\x9f\xc3\xa9"]
    stop_words = [("core", word) for word in ("de", "la", "avec", "été", "notre", "a")]
    stop_words += [
        ("broad", word) for word in ("de", "de", "très", "l'art", "robes", "soutient")
    ]
    train_schema = pa.schema([*fields, ("ref_stock", pa.string())])
    feed_schema = to_arrow_schema(schema.FEED_SCHEMA)
    node_columns = "node_no feature threshold missing_left node_value tree_weight"
    return {
        "listings_train": pa.Table.from_pylist(train_rows, train_schema),
        "listings_test": pa.Table.from_pylist(
            test_rows, pa.schema(sorted(fields, key=str))
        ),
        "listing_labels": _table(_generate_labels(rng, train_rows), "id delai_vente"),
        "listing_feed": pa.Table.from_pylist(
            _generate_feed_events(rng, test_rows), feed_schema
        ),
        "export_records": _table(
            _generate_export_records(rng), " ".join(schema.RECORD_SCHEMA.names)
        ),
        "description_bytes": _table(enumerate(blobs), "blob_id raw_bytes"),
        "cv_trials": _table([trial.values() for trial in trials], " ".join(trials[0])),
        "cv_rounds": _table(rounds, "trial_id round_no train_loss valid_loss"),
        "tree_nodes": _table(
            _generate_tree_nodes(rng), f"model_name round_no class_no {node_columns}"
        ),
        "stop_words": _table(stop_words, "list_name word"),
        "size_map": _table(
            [("S", "36"), ("Petit", "S"), ("T2", "TU")], "old_size new_size"
        ),
    }


def write_edge_case_tables(output_dir):
    """Write each table to ``output_dir`` as Parquet, with its rows in random order."""
    rng = random.Random(11)
    for name, table in build_edge_case_tables().items():
        row_order = rng.sample(range(table.num_rows), table.num_rows)
        pq.write_table(table.take(row_order), output_dir / f"{name}.parquet")
