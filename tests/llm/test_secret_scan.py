"""All credentials in this module are fake test data."""

import random
import re

import pyarrow as pa

from gleanery.llm import queries
from gleanery.llm.secret_scan import _findings_of, mark_secrets, redact_secrets
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    expected_span_report_row,
    read_table_rows,
)
from tests.support import assert_rows

KEY_LINES = [
    "-----BEGIN MADE UP KEY-----",
    "bWFkZSB1cCBmb3IgdGhlIHRlc3Q" * 2,
    "-----END KEY-----",
]
KEY = "\n".join(KEY_LINES)
INDENTED_KEY = "\n    ".join(KEY_LINES)
SECRET_CASES = {
    f'PRIVATE_KEY = """\n{KEY}\n"""': [KEY],
    f"tls:\n  private_key: |-\n    {INDENTED_KEY}\n  port: 8443": [INDENTED_KEY],
    'SETTINGS = """\nhost = db-1\npwd = 9f!Lk#22\n"""': ["9f!Lk#22"],
    "app.ini: |\n  pwd = 9f!Lk#22\n": ["9f!Lk#22"],
    'DATABASE_URL = "postgres://app:s3cr!t99@db.example:5432/shop"': ["s3cr!t99"],
    'P=Zx81!kd\nCACHE="redis://:${P}@cache.example"': ["Zx81!kd"],
    'a = "x9"; b = "Kq27"; db_pass = a + b': ["x9", "Kq27"],
    'first = "Zx81!kd"\ncopy = first\nAPI_KEY = copy': ["Zx81!kd"],
    'x = "old-1"\nx = "new-2"\npwd = x': ["new-2"],
    'HEAD=ab12\nexport DB_PWD="${HEAD}!z9"': ["ab12", "!z9"],
    '{"clientSecret": "p@ss w0rd", "user": "bob-7"}': ["p@ss w0rd"],
    "db:\n  passphrase: 9f!Lk#22\n  host: db-1.local": ["9f!Lk#22"],
    "signing_key: str = 'k#9dk20s'": ["k#9dk20s"],
    "$config['pwd'] = 'ab1' . 'cd2';": ["ab1", "cd2"],
    'accessKey := "Q7#pl09x"': ["Q7#pl09x"],
    '#define WIFI_PASS "h0me!net"': ["h0me!net"],
    "<password>s3cr!t99</password>": ["s3cr!t99"],
    '<add key="DbPassword" value="s3cr!t99"/>': ["s3cr!t99"],
    'user.setPassword("s3cr!t99"); props.put("db.pwd", "an0ther!")': [
        "s3cr!t99",
        "an0ther!",
    ],
    'connect(host="h-1", pwd="s3\\"cr!t")': ['s3\\"cr!t'],
    "mysql --pwd=r00t!pw": ["r00t!pw"],
    'const pwd = process.env.A || settings["b"] || "x9!Kq27";': ["x9!Kq27"],
    'pwd = os.getenv("LOGIN") or "x9!Kq27"': ["x9!Kq27"],
    'val pwd = System.getenv("LOGIN") ?: "x9!Kq27"': ["x9!Kq27"],
    'DB_PWD="${LOGIN:-x9!Kq27}"': ["x9!Kq27"],
    'signingKey := []byte("x9!Kq27")': ["x9!Kq27"],
    'pwd = (\n    "x9!K"\n    "q27z"\n)\n"a-1 b"': ["x9!K", "q27z"],
}
SECRET_FREE_TEXTS = [
    f'PUBLIC_KEY = """\n{KEY}\n"""',
    "password: >\n  Choose a long one\n  and never use it twice.",
    "See postgres://user:password@host/db or https://example.org:8080/@someone",
    'pwd = os.getenv("DB_PWD")',
    'pwd = "${DB_PWD}"',
    'pwd = os.getenv("DB_PWD") or ""',
    'pwd = read("pw-1.txt") or ask("Login-1")',
    'DB_PWD="${LOGIN:-changeme}"',
    'pwd = "<your password>"',
    'password_file = "/run/pw-1.txt"',
    'greeting = "x9!Kq27"',
    'x = "x9!Kq27"\nx = read()\npwd = x',
    'password_error = "That was not the right one"',
    "The key: patience, and the pass: narrow.",
]
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match.groups()[-1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(10)
    parts = [
        *"==: \"'\n😀;",
        "Token",
        "toKen",
        "api_key",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCD1234",
    ]
    rows = [(x, "".join(rng.choices(parts, k=30))) for x in range(3000)]
    for row in mark_secrets(create_documents_df(spark, rows)).collect():
        assert list(map(tuple, row.base_spans)) == find_reference_spans(
            row.text
        ), row.text
        assert set(row.base_spans) <= set(row.spans)


def test_detects_literals_that_flow_into_credential_names(spark):
    marked_rows = mark_secrets(
        create_documents_df(spark, list(enumerate([*SECRET_CASES, *SECRET_FREE_TEXTS])))
    ).collect()
    secrets_by_text = {
        row.text: [row.text[x.start : x.end] for x in row.spans] for row in marked_rows
    }
    assert secrets_by_text == SECRET_CASES | dict.fromkeys(SECRET_FREE_TEXTS, [])


def test_detects_key_at_end_of_long_value(spark):
    filler = "some plain words " * 300
    key = KEY_LINES[1]
    key_prefix, key_suffix = key[:27], key[27:]
    secrets_by_text = {
        f"private_key: |\n  {filler}\n  {key}\n": [f"{filler}\n  {key}"],
        f'PRIVATE_KEY = """\n{filler}\n{key}\n"""': [f"{filler}\n{key}"],
        f'auth = "{filler}{key}"': [filler + key],
        f'a = "{filler}"\nb = a + "{key_prefix}"\nauth = b + "{key_suffix}"': [
            filler,
            key_prefix,
            key_suffix,
        ],
        f'A="{filler}{key}"\nPWD="see ${{A}}"': [filler + key, "see "],
        f'pwd = "{filler}{key}"\nauth = "see " + pwd + "!"': [
            filler + key,
            "see ",
            "!",
        ],
        f'pwd = "{filler}" + "{filler}"': [],
    }
    marked_rows = mark_secrets(
        create_documents_df(spark, list(enumerate(secrets_by_text)))
    ).collect()
    assert {
        row.text: [row.text[x.start : x.end] for x in row.spans] for row in marked_rows
    } == secrets_by_text


def test_redaction_merges_overlaps_and_preserves_edge_case_rows(spark):
    secret_rows = [(1, f"😀 token={'ab12' * 8} and pwd='x9!Kq27'.")]
    result = redact_secrets(
        create_documents_df(spark, secret_rows + make_edge_case_rows()).selectExpr(
            "*", "7 as spans"
        )
    )
    expected = [(1, "😀 [ASSIGN] and pwd='[LITERAL]'."), *make_edge_case_rows()]
    assert_rows(
        result.select("doc_id", "text", "spans"), [(*row, 7) for row in expected]
    )
    assert has_extra_columns(result.first())
    assert redact_secrets(create_documents_df(spark, [])).collect() == []


def test_scans_adversarial_input_in_linear_time(spark):
    exponential_concat = 'a = "x9!K"\n' + "a = a + a\n" * 5000 + "pwd = a"
    texts = [exponential_concat, "a-" * 100_000 + " :", 'x="' * 50_000, "a=" * 100_000]
    texts += [
        "a" + " " * 200_000 + "(",
        'a="""\n' * 30_000,
        " a: |\n" * 30_000,
        "://a:" * 40_000,
    ]
    marked_rows = mark_secrets(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert [list(map(tuple, row.spans)) for row in marked_rows] == [
        [("literal", 5, 9)]
    ] + [[]] * 7


def test_concatenated_value_is_not_copied_per_literal():
    text = "pwd = " + " + ".join(['"x9!K"'] * 20_000)
    findings = _findings_of(pa.array([text]))
    assert len(findings[0]["literals"]) == 20_000 and findings.nbytes < 4 * len(text)


def test_secrets_query_matches_reference_on_sample_documents(spark, data_dir):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.secrets(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        assert rows_by_doc_id[doc_id] == expected_span_report_row(
            doc_id, find_reference_spans(text), REFERENCE_RULES
        )
