"""Tests for secret scanning. All credentials are fake test values."""

import random
import re
import time

import pytest

from shelftrail.llm.secret_scan import PATTERN_KINDS, find_secrets, mask_secrets, scan
from tests.llm.support import create_documents_df, make_edge_case_documents
from tests.support import assert_rows_equal

ASSIGNMENT_CASES = {
    "db_pass = 'n0t-real!'": [("literal", "n0t-real!")],
    '{"privateKey": "made up 123"}': [("literal", "made up 123")],
    "export SMTP_PWD=qu1rk#y": [("literal", "qu1rk#y")],
    "auth:\n  passphrase: wombat  # not real\n": [("literal", "wombat")],
    'signing_key: str = "f4ke!key"': [("literal", "f4ke!key")],
    'conf["db_pwd"] = "f4ke!"': [("literal", "f4ke!")],
    "$login = array('pwd' => 'f4ke!');": [("literal", "f4ke!")],
    "define('DB_PASSWORD', 'f4ke!');": [("literal", "f4ke!")],
    'client.setPassword("f4ke!");': [("literal", "f4ke!")],
    "<password>f4ke!</password>": [("literal", "f4ke!")],
    '<add key="DbPassword" value="f4ke!"/>': [("literal", "f4ke!")],
    "- name: DB_PASSWORD\n  value: f4ke!\n": [("literal", "f4ke!")],
    'url = "Server=db;Pwd=f4ke!;"': [("literal", "f4ke!")],
    'private_key = """made\nup 1"""': [("literal", "made\nup 1")],
    "it's here: a = 'f4ke!'\nb = a\nself.pwd = b": [("propagated", "f4ke!")],
    'x := "made"\ny := "up-42"\npwd := x + y': [
        ("propagated", "made"),
        ("propagated", "up-42"),
    ],
    'PART=f4ke!\nAUTH_PASS="${PART}"': [("propagated", "f4ke!")],
    "a = 'first!'\na = 'second!'\npwd = a": [("propagated", "second!")],
    '#define API_KEY "f4ke!"': [("literal", "f4ke!")],
    "FROM scratch\nENV DB_PASSWORD f4ke!\nENV DB_PWD=f4ke?": [
        ("literal", "f4ke!"),
        ("literal", "f4ke?"),
    ],
    "login --password f4ke! --user wombat": [("literal", "f4ke!")],
    'url = "postgres://wombat:f4ke!@db.invalid/app"': [("literal", "f4ke!")],
    "Authorization: Bearer f4ke.f4ke\n": [("literal", "f4ke.f4ke")],
    "private_key: |\n  made\n  up 1\nuser: wombat": [("literal", "made\n  up 1")],
    "run: |\n  export DB_PWD=f4ke!\n  start": [("literal", "f4ke!")],
    "shared: &common f4ke!\npassword: *common\n": [("propagated", "f4ke!")],
    'String k = "f4ke!";\nclient.setPassword(k);': [("propagated", "f4ke!")],
    'k = "f4ke!"\nurl = f"redis://:{k}@db.invalid"': [("propagated", "f4ke!")],
    'user, pwd = "wombat1", "f4ke!"': [("literal", "f4ke!")],
    'const [k, n] = ["f4ke!", "wombat1"];\npwd = k': [("propagated", "f4ke!")],
    'connect(\n  host, pwd="f4ke!", user="wombat1")': [("literal", "f4ke!")],
    'pwd = backup = first = "f4ke!"': [("propagated", "f4ke!")],
    'backup = "stale!1"\npwd = backup = "f4ke!"': [("propagated", "f4ke!")],
    'k = os.environ.get("DB_PASSWORD", "f4ke!")': [("literal", "f4ke!")],
    'k = os.getenv("DB_PASSWORD", "")': [],
    "Give the --password option to log in at https://db.invalid:8080/@wombat": [],
    "pwd = a\na = 'too late'": [],
    'pwd = "<your password>"\npass = "****"\nsecret = None': [],
    "pwd = getpass()\nmax_tokens_per_line = 1234\npassword_file = '/etc/app'": [],
    "if pwd == 'f4ke!': pass": [],
    'name = "Wombat"\nkey = "colour"': [],
    "The mountain pass: closed until May.": [],
}


def find_pattern_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(2))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_literal_and_propagated_secrets_in_assignments(spark):
    scanned_rows = find_secrets(
        create_documents_df(spark, enumerate(ASSIGNMENT_CASES))
    ).collect()
    actual = {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in scanned_rows
    }
    assert actual == ASSIGNMENT_CASES


def test_fixed_patterns_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_key",
        "apikey",
        "ſecret",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    fragments += ["AKIA", "😀", "ab", 9 * "0", 8 * "Z"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    scanned_rows = find_secrets(create_documents_df(spark, enumerate(texts))).collect()
    assert {span.kind for row in scanned_rows for span in row.secrets} >= set(
        PATTERN_KINDS
    )
    for row in scanned_rows:
        assert [
            span[:3] for span in row.secrets if span.kind in PATTERN_KINDS
        ] == find_pattern_matches(row.text)


def test_masking_changes_only_secrets(spark):
    long_prefix = 200_000 * "é "
    docs_with_secrets = [
        (1, f'😀 token = "x{30 * "a"}" and pwd = "f4ke!"'),
        (None, f"{long_prefix}AKIA{16 * 'Z'}"),
    ]
    masked_df = mask_secrets(
        create_documents_df(spark, [*make_edge_case_documents(), *docs_with_secrets])
    )
    expected = [
        (1, '😀 token = "[SECRET]" and pwd = "[SECRET]"'),
        (None, f"{long_prefix}[SECRET]"),
    ]
    assert_rows_equal(
        masked_df.select("doc_id", "text"), [*make_edge_case_documents(), *expected]
    )
    assert find_secrets(masked_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(create_documents_df(spark, [])).collect()
        == mask_secrets(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        'a="\\"',
        "a = a + a\n",
        "pwd='''",
        "a-",
        "<a>",
        "pwd: ",
        "set",
        "a='b'+",
        "pwd=",
    ]
    + [" a: |\n", "--a ", "://a:", "a: &a ", "#define ", "setA(a"]
    + ["a, ", "a = ", "a, b = a, b\n", "a, b = 'c',\n", "a, b = '''\n"],
)
def test_scans_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    scan(30_000 * unit)
    assert time.process_time() - start_time < 5
