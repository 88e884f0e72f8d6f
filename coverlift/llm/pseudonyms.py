"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

A Feistel permutation maps each value that passes validation to another valid value of the same kind: card
numbers keep a valid check digit and dates remain valid dates. Equal values get the same pseudonym across
documents and formats without a lookup table or shuffle, and distinct values never collide. Anyone with the
key can reverse the mapping, so this is pseudonymisation, not anonymisation.

If a candidate fails validation, the remaining formats are tried at the same start position and may match a
shorter or longer span. Ambiguous digit sequences match only after an identifying keyword.
"""

import hashlib
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlift.llm import value_formats as formats
from coverlift.llm.batches import to_struct_array, text_udf
from coverlift.llm.feistel import Feistel
from coverlift.llm.frames import unwrap_row, wrap_row

# Number of characters before a candidate that are checked as its context.
CONTEXT_CHARS = 40
# IBAN length -> country codes. These IBANs end with a full group of four, so the next word could match as another group.
_IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}
# National number length -> calling codes, for countries with fixed-length phone numbers.
_PHONE_LENGTHS = {9: "31|33|34|41|48|61", 10: "7|44|91"}


class PiiFormat(NamedTuple):
    """One format of a ``kind`` of PII, matched by the ``look`` regex. Its context must end with ``cue`` and not with ``veto``."""

    kind: str
    look: str
    pseudonym: Callable[[Feistel, str], str | None]
    cue: str = ""
    veto: str = "(?!)"


def _make_date_format(kind: str, pattern: str, *field_orders: str) -> PiiFormat:
    return PiiFormat(kind, pattern, partial(formats.calendar_day, field_orders))


_END = r"(?![0-9A-Za-z]|[-.][0-9])"
_DIGITS_END = "(?![0-9])"
_MONTH_PATTERN = (
    rf"(?ai:{'|'.join(f'{name}|{name[:3]}' for name in formats.MONTHS)}|Sept)\.?"
)
_DAY = "[0-9]{1,2}(?ai:st|nd|rd|th)?"
_YEAR = "[0-9]{4}" + _DIGITS_END
_NUMBER_CONTEXT_SUFFIX = r"(?:\W+(?:number|no|is|at|on|me|us))*\W*"
_SSN_CONTEXT_PATTERN = r"(?:ssn|social security)" + _NUMBER_CONTEXT_SUFFIX
_PHONE_CONTEXT_PATTERN = (
    r"(?:phone|\b(?:tel|fax|cell|mobile|call))" + _NUMBER_CONTEXT_SUFFIX
)
_SECRET_ASSIGNMENT_PATTERN = r"""\w{0,40}?(?i:password|passwd|token|secret|(?:api|access|secret)_?key)["']?[ \t]*[=:][ \t]*"""
_IBAN_PATTERNS = (
    *(
        f"(?:{countries})[0-9]{{2}}(?: [0-9A-Z]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _IBAN_LENGTHS.items()
    ),
    r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)",
)
_CARD_PATTERNS = (
    "[0-9]{13,19}",
    "[0-9]{4}(?:[ .-][0-9]{4}){3}",
    "[0-9]{4}(?:[ .-][0-9]{4}){2,3}[ .-][0-9]{1,3}",
    "[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}",
)
_PHONE_PATTERNS = (
    r"\+1[ .-]?[0-9]{10}",
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\)[ -]?|[0-9]{3}[.-]|(?<=\+1 )[0-9]{3} )[0-9]{3}[ .-][0-9]{4}",
    "[2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4}",
)
_INTERNATIONAL_PHONE_PATTERNS = (
    *(
        rf"\+(?:{codes})(?: ?\(0\))?+(?:[ .()-]{{0,2}}[0-9]){{{length}}}"
        for length, codes in _PHONE_LENGTHS.items()
    ),
    r"\+[2-9](?:(?: ?\(0\))?+[ .()-]{0,2}[0-9]){7,14}",
)
# Order matters: earlier formats are tried first.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        formats.email,
    ),
    PiiFormat(
        "access_key",
        r"(?:AKIA|ASIA)[0-9A-Z]{16}\b|gh[pousr]_[0-9A-Za-z]{36}\b",
        formats.access_key,
    ),
    PiiFormat(
        "secret",
        _SECRET_ASSIGNMENT_PATTERN
        + r"""(?:["'][^\s"']{6,}+(?=["'])|\w[^\s"'`,;&()[\]{}<>\\]{5,}+(?![([]))""",
        formats.assigned_secret,
    ),
    *(
        PiiFormat("iban", pattern + "(?![0-9A-Za-z])", formats.iban)
        for pattern in _IBAN_PATTERNS
    ),
    PiiFormat(
        "hardware_address",
        "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:{0,2}[0-9A-Za-z])",
        formats.hardware_address,
    ),
    PiiFormat(
        "ipv6_address",
        r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:{0,2}[0-9A-Za-z]|\.[0-9])",
        formats.ipv6_address,
    ),
    *(
        PiiFormat("card", pattern + _DIGITS_END, formats.card)
        for pattern in _CARD_PATTERNS
    ),
    PiiFormat(
        "social_security",
        "[0-9]{3}(?:-[0-9]{2}-| [0-9]{2} )[0-9]{4}" + _END,
        formats.social_security,
    ),
    PiiFormat(
        "social_security",
        r"[0-9]{3}\.?[0-9]{2}\.?[0-9]{4}" + _END,
        formats.social_security,
        _SSN_CONTEXT_PATTERN,
    ),
    PiiFormat(
        "ip_address",
        r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
        formats.ip_address,
        veto=r"(?:version|release|section|clause|§)[\W_]*",
    ),
    *(
        PiiFormat("phone", pattern + _END, formats.north_american_phone)
        for pattern in _PHONE_PATTERNS
    ),
    PiiFormat(
        "phone",
        "1?[0-9]{10}" + _END,
        formats.north_american_phone,
        _PHONE_CONTEXT_PATTERN,
    ),
    *(
        PiiFormat(
            "international_phone",
            r"(?!\+[0-9]+\.[0-9]+(?![ .-]?[0-9]))" + pattern + _END,
            formats.international_phone,
        )
        for pattern in _INTERNATIONAL_PHONE_PATTERNS
    ),
    _make_date_format(
        "iso_date",
        r"[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/|\.[0-9]{2}\.(?=[0-9]{2}))[0-9]{1,2}"
        + _DIGITS_END,
        "ymd",
    ),
    _make_date_format("slashed_date", "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR, "mdy", "dmy"),
    _make_date_format("dashed_date", "[0-9]{1,2}-[0-9]{1,2}-" + _YEAR, "dmy", "mdy"),
    _make_date_format(
        "dotted_date",
        r"[0-9]{1,2}\.[0-9]{1,2}\." + _YEAR + r"(?!\.[0-9])",
        "dmy",
        "mdy",
    ),
    _make_date_format("month_first_date", f"{_MONTH_PATTERN} {_DAY},? {_YEAR}", "mdy"),
    _make_date_format(
        "day_first_date", f"{_DAY}(?: of |[ -]){_MONTH_PATTERN},?[ -]{_YEAR}", "dmy"
    ),
)
_FORMAT_REGEXES = [re.compile(fmt.look) for fmt in PII_FORMATS]
_CANDIDATE_REGEX = re.compile(
    r"(?<![0-9A-Za-z])(?<![0-9]\.)(?:"
    + "|".join(f"({fmt.look})" for fmt in PII_FORMATS)
    + ")"
)
# Every candidate contains a match for this prefilter, and no candidate spans multiple lines.
_PREFILTER_PATTERN = "[0-9@=:_]|AKIA|ASIA"
_SEARCH_PREFILTER = re.compile(_PREFILTER_PATTERN).search


def _match_first_valid_format(
    candidate: re.Match, cipher: Feistel
) -> tuple[str, int, str] | None:
    """Return the kind, end offset and pseudonym of the first valid format at the candidate's start, or None."""
    line = candidate.string
    start = candidate.start()
    first_index = candidate.lastindex - 1
    context = line[max(start - CONTEXT_CHARS, 0) : start].lower()
    for fmt, regex in zip(
        PII_FORMATS[first_index:], _FORMAT_REGEXES[first_index:], strict=True
    ):
        match = regex.match(line, start)
        if (
            match
            and re.search(fmt.cue + "$", context)
            and not re.search(fmt.veto + "$", context)
        ):
            if (pseudonym := fmt.pseudonym(cipher, match[0])) is not None:
                return fmt.kind, match.end(), pseudonym
    return None


def pseudonymise_text(text: str, cipher: Feistel) -> tuple[str, list[dict]]:
    """Return the pseudonymised text and each pseudonym's ``kind``, ``start`` and ``end`` in it, in code points."""
    parts, spans, output_pos = [], [], 0
    for line in text.split("\n"):
        line_pos = 0
        candidate = _SEARCH_PREFILTER(line) and _CANDIDATE_REGEX.search(line)
        while candidate:
            if valid_match := _match_first_valid_format(candidate, cipher):
                (kind, end, pseudonym), start = (
                    valid_match,
                    output_pos + candidate.start() - line_pos,
                )
                parts += [line[line_pos : candidate.start()], pseudonym]
                line_pos, output_pos = end, start + len(pseudonym)
                spans.append({"kind": kind, "start": start, "end": output_pos})
            candidate = _CANDIDATE_REGEX.search(
                line, max(line_pos, candidate.start() + 1)
            )
        parts += [line[line_pos:], "\n"]
        output_pos += len(line) - line_pos + 1
    return "".join(parts[:-1]), spans


def _pseudonymise_slice(cipher: Feistel, texts: pa.Array) -> pa.Array:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    results = [
        pseudonymise_text(text.as_py(), cipher) if needs_scan else (None, [])
        for text, needs_scan in zip(texts, prefilter_mask)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    changed_texts = pa.array(
        [text if spans else None for text, spans in results], pa.string()
    )
    return to_struct_array(
        {
            "text": changed_texts,
            "spans": pa.array([spans for _, spans in results], pa.list_(span_type)),
        }
    )


def key_fingerprint(key: bytes) -> str:
    """Return a short key identifier to store with pseudonyms, showing which are linkable and which key produced them."""
    return hashlib.sha256(b"fingerprint of " + key).hexdigest()[:12]


def with_pseudonyms(docs: DataFrame, key: bytes, backwards: bool = False) -> DataFrame:
    """Pseudonymise ``text`` and add ``replaced``, listing the ``kind``, ``start`` and ``end`` of each pseudonym.

    `PII_FORMATS` lists the detected formats. Candidates that fail validation and dates outside the years
    1900 to 2099 are left unchanged. Set ``backwards`` with the same key to restore the original values.

    Null text stays null, with no replacements. The result depends only on each row's text, so duplicate rows
    remain identical. Empty input returns an empty DataFrame. Texts of any length are scanned in full, and only
    month names can change the length. Other columns are preserved, but an existing ``replaced`` is overwritten.
    """
    if not key:
        raise ValueError("the pseudonym key is empty")
    return_type = (
        "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    pseudonymise_udf = text_udf(
        partial(_pseudonymise_slice, Feistel(key, backwards)), return_type
    )
    pseudonymised_df = docs.select(wrap_row(), pseudonymise_udf("text").alias("new"))
    updated_row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    return unwrap_row(
        pseudonymised_df.select(
            updated_row.alias("row"), F.col("new.spans").alias("replaced")
        ),
        "replaced",
    )


def pseudonymise(
    docs: DataFrame, key: bytes, length_column: str = "n_chars"
) -> DataFrame:
    """Apply `with_pseudonyms` without adding ``replaced``. Adjust ``length_column``, if present, by the change in length."""
    pseudonymised_df = with_pseudonyms(docs.select(wrap_row(), "text"), key)
    updated_row = pseudonymised_df["row"].withField("text", pseudonymised_df["text"])
    if length_column in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        updated_row = updated_row.withField(
            length_column, pseudonymised_df["row"][length_column] + length_delta
        )
    return unwrap_row(pseudonymised_df.select(updated_row.alias("row")))
