"""Small hand-written versions of the standard tables, covering edge cases and malformed rows.

All data is synthetic, including the corrupted lines.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LINE_COLUMNS = {
    "file_name": pa.string(),
    "byte_offset": pa.int64(),
    "line": pa.string(),
}
_VECTOR_TYPE = pa.list_(pa.struct({"idx": pa.int64(), "value": pa.float64()}))
_TABLE_COLUMNS = {
    "keyword_lines": _LINE_COLUMNS,
    "title_lines": _LINE_COLUMNS,
    "user_lines": _LINE_COLUMNS,
    "example_lines": _LINE_COLUMNS | {"kind": pa.string()},
    "model_lines": _LINE_COLUMNS,
    "keywords": {"keyword_id": pa.int64(), "keyword": pa.string(), "label": pa.int32()},
    "keyword_users": {"keyword": pa.string(), "user_name": pa.string()},
    "examples": {
        "keyword_id": pa.int64(),
        "label": pa.int32(),
        "features": _VECTOR_TYPE,
    },
    "feature_entries": {
        "keyword_id": pa.int64(),
        "block_no": pa.int32(),
        "idx": pa.int64(),
        "value": pa.float64(),
    },
    "model_weights": {"label": pa.int32(), "idx": pa.int64(), "weight": pa.float64()},
    "term_dictionary": {"term": pa.string(), "idx": pa.int64(), "idf": pa.float64()},
    "lexicon": {"word": pa.string()},
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
}


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all standard tables as Parquet; those missing from ``tables`` are written empty."""
    for name, columns in _TABLE_COLUMNS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def files_to_rows(files: dict[str, list[str]], *extra_values: str) -> list[tuple]:
    """Convert text files to ``(file_name, byte_offset, line, ...)`` rows in reverse order."""
    rows = []
    for file_name, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((file_name, offset, line, *extra_values))
            offset += len(line.encode()) + 1
    return rows[::-1]


def _make_title_line(keyword: str, *titles: str, n_titles: int = 10) -> str:
    return "\t".join([keyword, *titles, *["Shop"] * (n_titles - len(titles))])


_TEXTS = [
    *(f"red box {i}" for i in range(12)),
    *[
        "Blue, big PEN",
        "blue pen",
        "big blue_pen",
        " padded ",
        "abc.de",
        "a a a",
        "",
        "?!",
        None,
    ],
    *[
        "北京鲜花店",
        "北京，鲜花店abc北京",
        "𠀀𠀁𠀂 🎁 ｆｕｌｌ x²",
        "cafe\u0301 café\u3000ok\xa0go",
    ],
    " ".join(f"w{i % 50}" for i in range(160)),
    "z" * 1000,
    "blue pen",
]

_TERMS = [
    "\ufeffa",
    "red",
    "blue",
    "pen",
    "a",
    "null",
    "NaN",
    "007",
    "#x",
    '"q',
    "\\",
    " ",
    "北京",
]
_WORDS = ["北京", "北京", "鲜花", "鲜花店", "京鲜", "𠀁𠀂", "", " 店", "abc", "店a"]

_SPARSE_BODIES = [
    *[
        "1 1:0.5 3:-1e-2",
        "+2\t2:1 4:0",
        "-999 1:1",
        "1",
        "2 1:.5 2:5. 999999999:1E+0",
        "-1 2:2",
    ],
    *[
        "1 0:1",
        "1 2:1 1:1",
        "1 1:1 1:1",
        "1 1:NaN",
        "1 1:1e999",
        "1 1:",
        "1  1:1",
        "x 1:1",
    ],
    *[
        "1.0 1:1",
        "1 1:1d",
        "1 1:0x1p3",
        "1234567890 1:1",
        "1 1234567890:1",
        "1 1:1\u2028",
        "",
    ],
    "2 " + " ".join(f"{idx}:0.001" for idx in range(1, 5001)),
]

TABLES = {
    "keyword_lines": files_to_rows(
        {
            "b.txt": [
                f"{text}\t{i % 3 or '-'}" for i, text in enumerate(_TEXTS) if text
            ],
            "B.txt": [
                "\ufeffpen\t1",
                "",
                " \t ",
                "\t2",
                "7",
                "pen\t-1",
                "pen\t+4",
                "pen\t07",
            ],
            "b": [
                "cap\t3x",
                "cap \t 4",
                "cap\t99999999999",
                "cap\t1\tx",
                "\x1acap\t2\x0b",
                "cap",
            ],
            "_blank": ["\t", ""],
            "é": ["\u3000", "cap\t２", "cap\t2\x85", "cap\t\t2", "\x00cap\t1\x00"],
        }
    ),
    "title_lines": files_to_rows(
        {
            "t2": [
                _make_title_line("blue pen", "later fetch"),
                _make_title_line("", "Empty key"),
                "",
                "no tabs",
            ],
            "t1": [
                _make_title_line("blue pen", "Blue pens, blue ink", "", ' "quoted\\" '),
                _make_title_line("red box 1", "Red ink", n_titles=9),
                _make_title_line("red box 2", "北京 ink") + "\t\t",
                _make_title_line("red box 3", n_titles=9) + "\t ",
                _make_title_line("Blue pen", n_titles=8),
                _make_title_line("abc.de", n_titles=11),
                _make_title_line("?!", *["..."] * 10),
                "\t" * 10,
            ],
        }
    ),
    "user_lines": files_to_rows(
        {
            "u": [
                "pen\tu1",
                "pen\tu1",
                "pen\tu2\t",
                "pen\t",
                "\tu3",
                "cap\t ",
                "a\tb\tc",
                "",
                "cap",
            ]
        }
    ),
    "example_lines": [
        *files_to_rows(
            {
                "keyed-1": [
                    f"{i % 9}\t{body}" for i, body in enumerate(_SPARSE_BODIES)
                ],
                "keyed-0": [
                    " 10\t1 1:1 ",
                    "10\t2 2:3",
                    "",
                    "k1\t1",
                    "11 1 1:1",
                    "9" * 19 + "\t1",
                ],
            },
            "keyed",
        ),
        *files_to_rows(
            {"plain-0": _SPARSE_BODIES, "plain-1": ["1 1:0.5 3:-1e-2 "]}, "plain"
        ),
        *files_to_rows(
            {
                "tokens-0": [
                    "1\ta a b x\ty",
                    "2\ta  c x\ty",
                    "3",
                    "03\ta b",
                    "x\ta",
                    "",
                    "4\tb C",
                ],
                "tokens-1": [
                    "1\tlater",
                    '5\tc null \\ "',
                    '6\tnull \\ "',
                    "9" * 19 + "\ta",
                ],
            },
            "tokens",
        ),
    ],
    "model_lines": files_to_rows(
        {
            "m": [
                "4 3 2.000000",
                "10\t0 1.5 0 0 -0.25 ",
                "2\t1E-7 0.0 -0 0 0.125 ",
                "1\t0 0 0 0 0 ",
            ]
        }
    ),
    "keywords": [
        (i * 2**33 - 5, text, (None, 0, 1, 2)[i % 4]) for i, text in enumerate(_TEXTS)
    ],
    "keyword_users": [
        *[
            ("blue pen", name)
            for name in ("u1", "u1", " u1", "U1", "u2 ", "once", "", None, "é")
        ],
        *[
            ("", "u2 "),
            ("", "u2"),
            (None, "u3"),
            ("unknown", "u3"),
            ("abc.de", "u3"),
            (None, None),
        ],
        *[
            ("?!", " "),
            ("?!", " "),
            ("a a a", None),
            ("red box 1", ""),
            ("red box 2", " u1"),
        ],
        *[("blue pen", "𠀀"), ("blue pen", "ｆ")],
    ],
    "examples": [
        (1, 1, [(1, 1.0), (2, 0.0)]),
        (2, 2, [(2, 0.5), (3, -0.5)]),
        (3, 0, []),
        (4, 9, [(2, 1.0), (2**40, 1.0)]),
        (5, None, []),
        (6, None, [(1, 0.5)]),
        (7, None, [(7, 1.0)]),
        (-8, 1, [(1, 0.5)]),
        *((2**35 + i, 2, [(2, 0.25)]) for i in range(30)),
    ],
    "feature_entries": [
        *[
            (-5, 1, 2, 3.0),
            (-5, 1, 2, 3.0),
            (-5, 1, 10, -4.0),
            (-5, 7, 1, 0.0),
            (-5, 7, 2, 0.0),
        ],
        *[
            (1, 1, 1, 3e250),
            (1, 1, 5, 4e250),
            (1, -2, 2**40, 3e-250),
            (1, -2, 1, 4e-250),
        ],
    ],
    "model_weights": [
        *[(1, 0, 0.25), (1, 1, 1.5), (1, 2, 1.0), (1, 3, 0.0001), (1, 4, 0.00009)],
        *[(2, 0, 0.25), (2, 2, 2.0), (2, 3, -2.0), (2, 4096, -0.0001), (5, 2, 0.0)],
    ],
    "term_dictionary": [
        (term, 3 * i + 1, 0.1 * i + 1e-9) for i, term in enumerate(_TERMS)
    ],
    "lexicon": [(word,) for word in _WORDS],
    "documents": [
        (1, "One two\ntwo"),
        (2, "two THREE"),
        (3, "three one"),
        (4, None),
        (5, ""),
    ],
}
