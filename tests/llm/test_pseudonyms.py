"""All addresses, numbers and credentials in this file are synthetic or published example values."""

import getpass
import inspect
import netrc
import re
import shlex
import tokenize
from contextlib import suppress
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from coverlift.llm.feistel import Feistel
from coverlift.llm.pseudonyms import pseudonymise, pseudonymise_text, with_pseudonyms
from coverlift.llm.value_formats import MONTHS
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, documents, generate_text

KEY = b"made-up key"
PII_TYPE_BY_VALUE = {
    "ann.lee42@mail.example.com": "email",
    "zoé@example.org": "email",
    "Иван.Łukasz@example.org": "email",
    "2001:db8::8a2e:370:7334": "ipv6_address",
    "00:00:5E:00:53:AF": "hardware_address",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "social_security",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+44 20 7946 0958": "international_phone",
    "192.0.2.17": "ip_address",
    "2020-02-29": "iso_date",
    "12/31/1999": "slashed_date",
    "31/12/1999": "slashed_date",
    "3/5/1980": "slashed_date",
    "01.03.1980": "dotted_date",
    "March 3, 1980": "month_first_date",
    "29 Feb 2000": "day_first_date",
    "212 555 0147": "phone",
    "+44 (0)20 7946 0958": "international_phone",
    "078 05 1120": "social_security",
    "25-12-1980": "dashed_date",
    "6011 0000 0000 0000 001": "card",
    "MARCH 5TH, 1980": "month_first_date",
    "2nd of may 1980": "day_first_date",
    "AKIA" + "MADEUP0123456789": "access_key",
    'db_password = "made-Up-1"': "secret",
    "TOKEN=" + "0123abcd" * 30: "secret",
}


def rewritten(text, key=KEY, backwards=False):
    return pseudonymise_text(text, Feistel(key, backwards))[0]


def shape(text):
    """Mask letters and digits by character class. Month names are truncated first, as their length may change."""
    text = re.sub(f"(?i){'|'.join(MONTHS)}", lambda match: match[0][:3], text)
    return re.sub(
        r"[^\W\d]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub(r"\d", "9", text),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    encrypted = [Feistel(KEY).number(value, size, "tweak") for value in range(size)]
    assert sorted(encrypted) == list(range(size))
    assert [
        Feistel(KEY, backwards=True).number(value, size, "tweak") for value in encrypted
    ] == list(range(size))


@pytest.mark.parametrize(
    "value", ["Ann.Lee@Example.com", "ZOÉ@example.org", "2001:DB8::A:1"]
)
def test_address_pseudonyms_are_case_insensitive(value):
    assert rewritten(value).lower() == rewritten(value.lower())


def test_non_latin_emails_are_replaced_and_restored():
    assert not any(
        name in rewritten(f"{name}@example.org")
        for name in ("иван", "νικος", "王伟", "محمد")
    )
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x700))):
        address = f"a{letter}@example.org"
        assert rewritten(rewritten(address), backwards=True) == address


def test_iban_match_excludes_trailing_word_and_ipv6_lookalikes_are_ignored():
    iban = "BE68 5390 0754 7034"
    assert rewritten(f"{iban} BIC") == f"{rewritten(iban)} BIC" != f"{iban} BIC"
    assert (
        rewritten("at 12:30:45, call add::bad::face")
        == "at 12:30:45, call add::bad::face"
    )


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonyms_are_format_preserving_reversible_and_key_dependent(value):
    text = f"é 😀\nsee {value} now."
    pseudonymised, spans = pseudonymise_text(text, Feistel(KEY))
    span = {
        "kind": PII_TYPE_BY_VALUE[value],
        "start": 8,
        "end": 8 + len(value.rstrip('"')),
    }
    assert spans == [span | {"end": span["end"] + len(pseudonymised) - len(text)}]
    assert value not in pseudonymised and shape(pseudonymised) == shape(text)
    assert pseudonymise_text(pseudonymised, Feistel(KEY, backwards=True)) == (
        text,
        [span],
    )
    assert rewritten(text, b"another key") != pseudonymised


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120",
        "300.1.2.3 and 1.2.3.4.5",
        "bind 0.0.0.0 or 127.0.0.1, mask 255.255.255.0",
        "2021-02-29 or 1492-10-12",
        "version 4.0, page 1234567, the secret: nobody knows",
        "order 078051120 of 2125550147 pieces at 1700000000004, version 1.2.3.4, offset +3.14159265",
        "token = tokenizer.encode(text)\nself.token = args.token2; f(password=new_value1, secret=values[12])",
        """eos_token = "<|end2|>"; pad_token=128009; token = 'newline'; PASSWORD = "${DB_PASS1}"; token==other12""",
        inspect.getsource(getpass),
        "x" * 100_000 + "@" + "1." * 50_000,
    ],
    ids=lambda text: text[:20],
)
def test_values_that_fail_validation_are_unchanged(text):
    assert rewritten(text) == text


@pytest.mark.parametrize("module", [tokenize, shlex, netrc])
def test_no_false_positive_secrets_in_source_code(module):
    assert "secret" not in {
        span["kind"]
        for span in pseudonymise_text(inspect.getsource(module), Feistel(KEY))[1]
    }


@pytest.mark.parametrize(
    "line",
    [
        "passwd='made$up'",
        "PASSWORD=madeupword",
        "password: madeup22",
        "?token=made4up",
        '"api_key": "madeup9"',
    ],
)
def test_detects_credentials_in_code_config_and_urls(line):
    assert rewritten(line) != line == rewritten(rewritten(line), backwards=True)


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", rewritten(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "(4111111111111111)"
    )
    assert (
        get_pseudonym_digits("+1 (212) 555-0147")
        == get_pseudonym_digits("+12125550147")
        == "1" + get_pseudonym_digits("212-555-0147")
    )
    assert datetime.strptime(
        rewritten("31.12.1999"), "%d.%m.%Y"
    ) == datetime.fromisoformat(rewritten("1999-12-31"))


@pytest.mark.parametrize(
    "after", ["/12", " 12/29", " 123", "-01", ".5", "exp", " 1234"]
)
@pytest.mark.parametrize("card", ["4111111111111111", "4111 1111 1111 1111"])
def test_card_number_is_replaced_regardless_of_suffix(card, after):
    assert rewritten(card + after) == rewritten(card) + after != card + after


def test_detects_unformatted_digits_after_context_keyword():
    assert rewritten("SSN: 078051120") == "SSN: " + rewritten("078-05-1120").replace(
        "-", ""
    )
    assert rewritten("Call me at 2125550147") == "Call me at " + rewritten(
        "212 555 0147"
    ).replace(" ", "")
    assert rewritten("+44 (0)20 7946 0958").replace("(0)", "") == rewritten(
        "+44 20 7946 0958"
    )


def test_date_has_same_pseudonym_in_every_format(chance):
    formats = [
        "%Y-%m-%d",
        "%-m/%-d/%Y",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%-d-%-m-%Y",
        "%B %-d, %Y",
        "%d %b %Y",
        "%d-%b-%Y",
    ]
    days = {date(1900, 1, 1) + timedelta(chance.randrange(73_000)) for _ in range(300)}
    pseudonyms = set()
    for day in days:
        pseudonyms.add(pseudonym := date.fromisoformat(rewritten(str(day))))
        for date_format in formats + ["%d/%m/%Y"] * (day.day > 12):
            assert rewritten(day.strftime(date_format)) == pseudonym.strftime(
                date_format
            )
            assert rewritten(
                pseudonym.strftime(date_format), backwards=True
            ) == day.strftime(date_format)
    assert len(pseudonyms) == len(days) and len(pseudonyms & days) < 10


def test_replacements_match_reference_validator(spark, chance):
    def detect_pii_type(word):
        if word.isdigit():
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2)) for i, digit in enumerate(word[::-1])
            )
            return "card" if sum(map(int, luhn_digits)) % 10 == 0 else None
        if re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", word):
            return "social_security"
        for pii_type, parse in (
            ("ip_address", IPv4Address),
            ("iso_date", date.fromisoformat),
        ):
            with suppress(ValueError):
                return parse(word) and pii_type
        return None

    templates = ["4###############", "###-0#-####", "1#.2##.#.##", "19##-0#-##", "word"]
    words = [
        re.sub("#", lambda _: chance.choice("0012369"), template)
        for template in chance.choices(templates, k=3000)
    ]
    (row,) = with_pseudonyms(documents(spark, [(1, ", ".join(words))]), KEY).collect()
    pairs = list(zip(words, row.text.split(", "), strict=True))
    assert all(
        detect_pii_type(old) == detect_pii_type(new)
        and (detect_pii_type(old) or old == new)
        for old, new in pairs
    )
    assert [span.kind for span in row.replaced] == list(
        filter(None, map(detect_pii_type, words))
    )
    assert len(set(pairs)) == len(set(words)) == len({new for _, new in pairs})
    assert sum(old != new for old, new in pairs) >= 0.995 * len(row.replaced)


def test_n_chars_is_updated_when_month_name_length_changes(spark):
    texts = [f"born {month} 1, 1980" for month in MONTHS]
    docs = documents(spark, enumerate([*texts, None])).selectExpr(
        "text", "bigint(length(text)) AS n_chars"
    )
    rows = (
        pseudonymise(docs.selectExpr("*", "n_chars AS before"), KEY)
        .where("n_chars <=> length(text)")
        .collect()
    )
    assert len(rows) == 13 and any(row.n_chars != row.before for row in rows)


def test_adjacent_values_are_replaced_independently():
    assert rewritten(" ".join(PII_TYPE_BY_VALUE)) == " ".join(
        map(rewritten, PII_TYPE_BY_VALUE)
    )


def test_pseudonymise_preserves_columns_and_round_trips(spark, chance):
    texts = [
        *PII_TYPE_BY_VALUE,
        *PII_TYPE_BY_VALUE,
        *EDGE_CASE_TEXTS,
        f"{generate_text(chance, 200_000)} 192.0.2.17",
    ]
    docs = documents(spark, [(None, text) for text in texts])
    pseudonymised_df = pseudonymise(docs, KEY)
    assert row_multiset(pseudonymised_df) == row_multiset(
        documents(spark, [(None, text and rewritten(text)) for text in texts])
    )
    restored_df = with_pseudonyms(pseudonymised_df, KEY, backwards=True)
    assert row_multiset(restored_df.drop("replaced")) == row_multiset(
        docs.drop("replaced")
    )
    assert restored_df.where("size(replaced) = 0").count() == len(EDGE_CASE_TEXTS)
    assert pseudonymise(docs.limit(0), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(docs, b"")
