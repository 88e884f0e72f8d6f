"""Validation and format-preserving pseudonymization of PII values.

Each public function takes a cipher and a value as it appears in the text. It returns a pseudonym in the
same format, or None if the value is invalid. The pseudonym depends on the value, not on its formatting,
and preserves every property that validation checks, so the same detector also matches the pseudonym.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase
from string import digits as DIGITS
from unicodedata import ucd_3_2_0

from coverlift.llm.feistel import CHARACTER_CLASSES, Feistel

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
# The wildcard address, the loopback address and subnet masks.
_is_non_identifying_ip = re.compile(r"0\.0\.0\.0|127\.0\.0\.1|255\.255\..*").fullmatch
# Hex letters form a separate class so that a hexadecimal secret remains valid hex.
_SECRET_CHAR_CLASSES = (
    DIGITS,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase,
)
# First and last code points of the Unicode blocks: accented Latin, Greek, Cyrillic, Hebrew, Arabic,
# Devanagari, Thai, kana, Chinese ideographs and Hangul syllables.
_SCRIPT_RANGES = (
    (0xC0, 0x24F),
    (0x370, 0x3FF),
    (0x400, 0x4FF),
    (0x590, 0x5FF),
    (0x600, 0x6FF),
    (0x900, 0x97F),
    (0xE00, 0xE7F),
    (0x3040, 0x30FF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
)


def _reversible_lower(character: str) -> str:
    """Lowercase a character only if uppercasing the result restores the original."""
    return character.lower() if character.lower().upper() == character else character


@cache
def _address_char_classes() -> tuple[str, ...]:
    """Return the character classes for email addresses: digits, plus the lowercase and caseless letters of each script."""
    classes = [DIGITS, ascii_lowercase]
    for first, last in _SCRIPT_RANGES:
        # Pin the Unicode version so that pseudonyms are stable across Python versions.
        letters = {
            letter
            for letter in map(chr, range(first, last + 1))
            if ucd_3_2_0.category(letter)[0] == "L"
        }
        uppercase = {
            letter
            for letter in letters
            if letter != _reversible_lower(letter)
            and _reversible_lower(letter) in letters
        }
        lowercase = set(map(_reversible_lower, uppercase))
        caseless = {
            letter
            for letter in letters - lowercase
            if _reversible_lower(letter) == letter != _reversible_lower(letter.upper())
        }
        caseless |= {letter for letter in letters if letter.lower() == letter.upper()}
        classes += ["".join(sorted(char_class)) for char_class in (lowercase, caseless)]
    return tuple(classes)


def _permute_preserving_case(
    cipher: Feistel, value: str, tweak: str, classes: Sequence[str]
) -> str:
    """Permute the lowercased value and restore its casing, so that case variants get matching pseudonyms."""
    lowered = "".join(map(_reversible_lower, value))
    permuted = cipher.characters(lowered, tweak, classes)
    return "".join(
        new if old == lower else new.upper()
        for old, lower, new in zip(value, lowered, permuted, strict=True)
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_preserving_format(
    value: str, replacement: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``pattern`` in ``value`` with the next item of ``replacement``, preserving separators."""
    replacement_iter = iter(replacement)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


def _luhn_check_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(number, 10)) for number in weighted_digits) % 10)


def _is_luhn_valid(number: str) -> bool:
    return _luhn_check_digit(number[:-1]) == number[-1]


def card(cipher: Feistel, value: str) -> str | None:
    number = _extract_digits(value)
    # One in ten timestamps and ISBNs passes the Luhn check, but their leading digits match no issuer prefix.
    if (
        not _is_luhn_valid(number)
        or len(number) not in (15, 16)
        and number[0] not in "3456"
    ):
        return None
    # Detection tries the first 16 digits of a longer number first, so cycle-walk until their Luhn validity is preserved.
    permuted = number
    while True:
        payload = number[0] + cipher.characters(permuted[1:-1], "card" + number[0])
        permuted = payload + _luhn_check_digit(payload)
        if _is_luhn_valid(permuted[:16]) == _is_luhn_valid(number[:16]):
            return _replace_preserving_format(value, permuted)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in account + country + "00")
    )
    return f"{98 - number % 97:02}"


def iban(cipher: Feistel, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = cipher.characters(account, "iban" + country)
    return _replace_preserving_format(
        value, country + _iban_check_digits(country, account) + account, "[0-9A-Z]"
    )


def social_security(cipher: Feistel, value: str) -> str | None:
    area, group, serial = map(
        int, re.fullmatch("(...)(..)(....)", _extract_digits(value)).groups()
    )
    if area == 666 or not (0 < area < 900 and group and serial):
        return None
    rank = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    area_group_rank, serial = divmod(
        cipher.number(rank, 898 * 99 * 9999, "social security"), 9999
    )
    area, group = divmod(area_group_rank, 99)
    return _replace_preserving_format(
        value, f"{area + 1 + (area >= 665):03}{group + 1:02}{serial + 1:04}"
    )


def north_american_phone(cipher: Feistel, value: str) -> str:
    prefix = _extract_digits(value)[:-10]
    number = _extract_digits(value)[-10:]
    # Valid area codes and exchanges start with 2-9. Preserve whether each one is valid.
    leading_alphabets = ["01" if number[i] in "01" else DIGITS[2:] for i in (0, 3)]
    alphabets = [
        leading_alphabets[0],
        DIGITS,
        DIGITS,
        leading_alphabets[1],
        *[DIGITS] * 6,
    ]
    return _replace_preserving_format(
        value, prefix + cipher.symbols(number, alphabets, "phone")
    )


def international_phone(cipher: Feistel, value: str) -> str | None:
    # Skip "(0)": it is the domestic trunk prefix, not part of the number.
    digit_pattern = r"(?!(?<=\()0\))[0-9]"
    number = "".join(re.findall(digit_pattern, value))
    if not 8 <= len(number) <= 15:
        return None
    return _replace_preserving_format(
        value,
        number[:3] + cipher.characters(number[3:], "phone" + number[:3]),
        digit_pattern,
    )


def ip_address(cipher: Feistel, value: str) -> str | None:
    octets = value.split(".")
    if any(
        int(octet) > 255 or str(int(octet)) != octet for octet in octets
    ) or _is_non_identifying_ip(value):
        return None
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    alphabets = ["".join(map(chr, ranges_by_width[len(octet)])) for octet in octets]
    address = "".join(chr(int(octet)) for octet in octets)
    while True:
        address = cipher.symbols(address, alphabets, "address")
        if not _is_non_identifying_ip(
            pseudonym := ".".join(str(ord(octet)) for octet in address)
        ):
            return pseudonym


def hardware_address(cipher: Feistel, value: str) -> str:
    permuted = _permute_preserving_case(
        cipher, re.sub("[:-]", "", value), "hardware address", _SECRET_CHAR_CLASSES
    )
    return _replace_preserving_format(value, permuted, "[^:-]")


def ipv6_address(cipher: Feistel, value: str) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    # A match with no digits is more likely a qualified name in source code.
    return (
        _permute_preserving_case(cipher, value, "address", _SECRET_CHAR_CLASSES)
        if _extract_digits(value)
        else None
    )


def _date_format_class(day: date) -> tuple[bool, ...]:
    """Return a key that groups dates that format and parse the same way. Dates are permuted within their group.

    The key records whether the month and day need zero-padding, whether the day could be parsed as a month,
    and whether the month name has an abbreviation.
    """
    return day.month < 10, day.day < 10, day.day <= 12, day.month == 5


@cache
def _dates_by_format_class() -> dict[tuple[bool, ...], list[date]]:
    classes = defaultdict(list)
    for day in map(
        date.fromordinal, range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    ):
        classes[_date_format_class(day)].append(day)
    return classes


def _parse_date(order: str, fields: list[str]) -> date | None:
    parts = dict(zip(order, fields, strict=True))
    month = (
        _extract_digits(parts["m"])
        or [name[:3] for name in MONTHS].index(parts["m"][:3].title()) + 1
    )
    try:
        return date(int(parts["y"]), int(month), int(_extract_digits(parts["d"])))
    except ValueError:
        return None


def _format_date_field(field: str, number: int) -> str:
    """Format ``number`` in the style of ``field``: zero-padded, ordinal or month name, with matching case."""
    if field.isalpha():
        text = MONTHS[number - 1][: None if field.title() in MONTHS else 3]
    else:
        suffix = (
            "th"
            if number in (11, 12, 13)
            else {1: "st", 2: "nd", 3: "rd"}.get(number % 10, "th")
        )
        text = f"{number:0{len(_extract_digits(field))}}{'' if field.isdigit() else suffix}"
    return (
        text.upper() if field.isupper() else text.lower() if field.islower() else text
    )


def calendar_day(orders: Sequence[str], cipher: Feistel, value: str) -> str | None:
    """Pseudonymize a date, parsing it with the first field order in ``orders`` that yields a valid date."""
    field_pattern = "(?i)[0-9]+(?:st|nd|rd|th)?|[a-z]{3,}"
    fields = re.findall(field_pattern, value)
    order, day = next(
        ((order, day) for order in orders if (day := _parse_date(order, fields))),
        (None, None),
    )
    if day is None or not FIRST_DAY <= day <= LAST_DAY:
        return None
    candidates = _dates_by_format_class()[_date_format_class(day)]
    day = candidates[
        cipher.number(
            bisect_left(candidates, day), len(candidates), f"date {candidates[0]}"
        )
    ]
    date_parts = {"y": day.year, "m": day.month, "d": day.day}
    return _replace_preserving_format(
        value,
        map(_format_date_field, fields, map(date_parts.get, order)),
        field_pattern,
    )


def email(cipher: Feistel, value: str) -> str:
    local_part, domain = value.split("@")
    host, tld = domain.rsplit(".", 1)
    mailbox = _permute_preserving_case(
        cipher, local_part, "mailbox", _address_char_classes()
    )
    return f"{mailbox}@{_permute_preserving_case(cipher, host, 'host', CHARACTER_CLASSES)}.{tld}"


def access_key(cipher: Feistel, value: str) -> str:
    return value[:4] + cipher.characters(value[4:], "access key")


def _is_secret(name: str, operator: str, quote: str, value: str) -> bool:
    """Return whether an assigned value looks like a credential rather than a variable, id or placeholder."""
    is_password = "passw" in name.lower()
    has_digit = bool(_extract_digits(value))
    if re.search(
        r"[{}<>\\]|^[$%[]|(?i:passw|token|secret|api_?key)", value
    ) or not re.search("[0-9A-Za-z]", value):
        return False
    if any(map(_extract_digits, re.findall("[0-9A-Za-z]{16,}", value))):
        return True
    if quote:
        return is_password or has_digit or len(value) >= 24
    if re.fullmatch(r"[^\W\d]\w*(?:\.[^\W\d]\w*)+|\w*_\w*", value):
        return False
    if name.isupper() and operator == "=" and not value.isdigit():
        return True
    return has_digit and (
        is_password or operator[0] in "=:" and bool(re.search("[A-Za-z]", value))
    )


def assigned_secret(cipher: Feistel, value: str) -> str | None:
    *assignment, secret = re.fullmatch(
        r"""(\w+)(["']?[ \t]*[=:][ \t]*)(["']?)(.+)""", value
    ).groups()
    if not _is_secret(*assignment, secret):
        return None
    return "".join(assignment) + cipher.characters(
        secret, "secret", _SECRET_CHAR_CLASSES
    )
