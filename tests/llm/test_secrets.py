"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm import by_hand
from tests.llm.by_hand import DOCS_SCHEMA
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.assignments import parse_assignments
from tillbook.llm.secrets import find_secrets, redact_secrets

CASES = {
    'dbPassphrase = "correct horse 9!"': [("literal", "correct horse 9!")],
    "pwd: str = 'n0t#real'": [("literal", "n0t#real")],
    "db: SecretStr = 'n0t#real'": [("literal", "n0t#real")],
    "Try this: pwd=n0t#real": [("literal", "n0t#real")],
    'signing_key := "n0t\\"real"': [("literal", 'n0t\\"real')],
    '{"user": "ana", "credentials": "n0t#real"}': [("literal", "n0t#real")],
    ":private_key => 'n0t#real'": [("literal", "n0t#real")],
    'os.environ["ACCESS_KEY"] = "n0t#real"': [("literal", "n0t#real")],
    "export DB_PASS=n0t#real7\nPORT=5432": [("literal", "n0t#real7")],
    "db:\n  client-secret-value: n0t#real\n": [("literal", "n0t#real")],
    "<config><password>n0t#real</password></config>": [("literal", "n0t#real")],
    'connect(host="db.example.com", pwd="n0t#real")': [("literal", "n0t#real")],
    'a = "n0t#real"\nb = a\npwd = b': [("propagated", "n0t#real")],
    'a = "n0t#real"; pwd = a + "t4il#end"': [
        ("propagated", "n0t#real"),
        ("literal", "t4il#end"),
    ],
    "A=n0t#real\nPWD=${A}": [("propagated", "n0t#real")],
    'a = "0ld#value"\na = "n3w#value"\npwd = f"{a}"\na = "l4ter#value"': [
        ("propagated", "n3w#value")
    ],
    'greeting = "n0t#real"\npwd = read_pwd()\npwd = pwd': [],
    'password_file = "/run/db7"\npublic_key = "ssh-x25"\npwd = "<your pwd>"\nif pwd == "n0t#real"': [],
    "The key: patience. Credentials: required.": [],
    "🙂 Token = 'abcdef' ſecret=abcdef": [("assign", "Token = 'abcdef")],
    'private_key = """n0t#real\nsecond line"""': [("literal", "n0t#real\nsecond line")],
    "tls:\n  private_key: |\n    n0t#real\n    line#2\n  port: 8443": [
        ("literal", "n0t#real\n    line#2")
    ],
    '#define BASE "n0t#real"\n#define WIFI_PASS BASE': [("propagated", "n0t#real")],
    "ENV DB_PWD n0t#real\nENV APP_PWD=als0#fake": [
        ("literal", "n0t#real"),
        ("literal", "als0#fake"),
    ],
    "login --user ana7 --password n0t#real --token --verbose2": [
        ("literal", "n0t#real")
    ],
    "define('DB_PASSWORD', 'n0t#real');": [("literal", "n0t#real")],
    'props.setProperty("db.password", "n0t#real")': [("literal", "n0t#real")],
    'value = os.getenv("DB_PWD", "n0t#real")': [("literal", "n0t#real")],
    'users.select("password", "address_line_2")': [],
    '<add key="Smtp2Password" value="n0t#real"/>': [("literal", "n0t#real")],
    "- name: DB_PASSWORD\n  value: n0t#real\n- name: PORT\n  value: 5432": [
        ("literal", "n0t#real")
    ],
    'dsn = "Server=db7;Uid=ana;Pwd=n0t#real;"': [("literal", "n0t#real")],
    "DB_URL=postgres://ana:n0t#real@db.example.com:5432/shop": [
        ("literal", "n0t#real")
    ],
    'p = "n0t#real"\nurl = f"amqp://ana:{p}@example.com"': [("propagated", "n0t#real")],
    "See https://example.com:8080/a@b or write to ana@example.com": [],
}


def test_detects_literals_assigned_to_sensitive_names_across_syntaxes(spark):
    rows = find_secrets(make_df(spark, DOCS_SCHEMA, enumerate(CASES))).collect()
    assert {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    } == CASES


def test_pattern_findings_match_reference_implementation(
    spark, tmp_path, documents, odd_rows
):
    key_names = ["token", "API_key", "paſſwd", "to\N{KELVIN SIGN}en"]
    fragments = [*key_names, *"=: \"'\n", "AKIA", "A1B2C3D4", "0123456789ab", "é🙂"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    texts += [text for text, *_ in documents.values()] + [text for _, text in odd_rows]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        by_hand.summarize_pattern_secrets(text) for text in texts
    ]
    assert all(
        [row.spans.count(kind) for kind in ("assign", "access", "hex")]
        == list(row[1:4])
        for row in rows
    )


def test_redaction_preserves_key_names_merges_overlaps_and_removes_all_secrets(spark):
    texts = [
        *CASES,
        f'é token = "x{"0123456789abcdef" * 2} y" and AKIA{"MADEUP00" * 2}.',
    ]
    redacted = redact_secrets(make_df(spark, DOCS_SCHEMA, enumerate(texts)))
    assert max(redacted.collect()).text == 'é token = "<SECRET>" and <SECRET>.'
    assert find_secrets(redacted).filter("size(spans) > 0").isEmpty()


def test_handles_edge_cases_column_collisions_and_empty_input(odd_docs, odd_rows):
    docs = odd_docs("spans")
    assert as_multiset(redact_secrets(docs)) == as_multiset(docs)
    assert [row.spans for row in find_secrets(docs).collect()] == [[]] * len(odd_rows)
    assert find_secrets(redact_secrets(docs.filter("false"))).isEmpty()


def test_parses_adversarial_input_in_linear_time():
    start_time = time.process_time()
    fragments = ("a=", 'a="', "a-", "<a>", "a: b ", "a=a+a\n", 'a="\\', "${")
    for fragment in (
        *fragments,
        'a="""',
        "a=b://",
        "://a:",
        "--a ",
        '("a",',
        "a: |\n ",
    ):
        parse_assignments(f"x=1 {fragment * 50_000}")
    assert time.process_time() - start_time < 10
