"""Detection patterns, validation and format-preserving pseudonymization for each PII type.

Each pseudonymizer returns None for an invalid value. Otherwise its result is valid in the same
format and depends only on the underlying value, not on its notation, punctuation or case.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, digits

from reelsift.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Country codes by IBAN length. Unlisted countries may use any length that otherwise passes validation.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_LENGTHS = {
    country: length
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}

# Maximum digits in a phone number, including the country code, for common codes. Other codes default to 15.
_PHONE_CODES_BY_LENGTH = {
    10: "45 47 65",
    11: "27 31 32 33 34 36 40 41 46 48 61",
    12: "20 30 44 52 81 82 90 91",
    13: "39 55 86",
}
_PHONE_LENGTHS = {
    code: length
    for length, codes in _PHONE_CODES_BY_LENGTH.items()
    for code in codes.split()
}

# A non-ASCII letter is substituted with a letter from the same block of this many code points.
_ALPHABET_BLOCK_SIZE = 32


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Substitute letters and digits within their own script, preserving the top-level domain."""
    address, tld = value.rsplit(".", 1)
    alphabets = [_substitution_alphabet(character) for character in address]
    normalized = [
        old if old in alphabet else old.lower()
        for old, alphabet in zip(address, alphabets)
    ]
    permuted = cipher.permute_choices("email", normalized, alphabets)
    return (
        "".join(
            new if old == folded else new.upper()
            for old, folded, new in zip(address, normalized, permuted)
        )
        + "."
        + tld
    )


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the account digits and recompute the check digits, preserving the country code and any letters."""
    country = value[:2]
    account = value[4:]
    length = len(value.replace(" ", ""))
    if (
        length < 15
        or length != _IBAN_LENGTHS.get(country, length)
        or value[2:4] != _iban_check_digits(country, account)
    ):
        return None
    account = _replace_digits(
        account, _permute_digits(f"iban {country}", _extract_digits(account), cipher)
    )
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the digits and recompute the Luhn check digit, preserving the first digit (the card network)."""
    number = _extract_digits(value)
    if number[-1] != _luhn_check_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(f"card {number[0]}", number[1:-1], cipher)
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_extract_digits(value))
    return (
        _replace_digits(
            value, f"{cipher.permute('ssn', number, 10**9, is_valid_ssn):09d}"
        )
        if is_valid_ssn(number)
        else None
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the digits, preserving the North American country code, the first two digits of any other, and a "(0)"."""
    code, trunk_prefix, rest = value.partition("(0)")
    number = _extract_digits(code + rest)
    is_international = value[0] == "+" and number[0] != "1"
    if (
        not 8
        <= len(number)
        <= (_PHONE_LENGTHS.get(number[:2], 15) if is_international else 11)
    ):
        return None
    prefix_length = 2 if is_international else len(number) - 10
    pseudonym = _replace_digits(
        code + rest,
        number[:prefix_length]
        + _permute_digits("phone", number[prefix_length:], cipher),
    )
    return pseudonym[: len(code)] + trunk_prefix + pseudonym[len(code) :]


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets, alphabets = zip(
        *((int(part), _OCTET_RANGES_BY_LENGTH[len(part)]) for part in value.split("."))
    )
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_choices("ipv4", octets, alphabets)))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a date within 1900 to 2099. Slash-separated dates are parsed month first where possible."""
    parts = re.split(r"(\W+)", value)
    month_first = parts[0].isalpha() or (parts[1] == "/" and int(parts[0]) <= 12)
    field_order = (
        "mdy"
        if month_first
        else "ymd" if len(_extract_digits(parts[0])) == 4 else "dmy"
    )
    old_fields = dict(zip(field_order, parts[::2]))
    month = old_fields["m"]
    day = _extract_digits(old_fields["d"])
    month_number = (
        _SHORT_MONTHS.index(month[:3].lower()) + 1 if month.isalpha() else int(month)
    )
    try:
        old_date = date(int(old_fields["y"]), month_number, int(day))
    except ValueError:
        return None

    new_date = _permute_day(old_date, cipher)
    month_name = (_SHORT_MONTHS if len(month) == 3 else _MONTHS)[new_date.month - 1]
    month_name = (
        month_name.upper()
        if month.isupper()
        else month_name.title() if month[0].isupper() else month_name
    )
    new_fields = {
        "y": str(new_date.year),
        "m": month_name if month.isalpha() else str(new_date.month).zfill(len(month)),
        "d": str(new_date.day).zfill(len(day))
        + ("" if old_fields["d"] == day else _ORDINAL_SUFFIXES.get(new_date.day, "th")),
    }
    parts[::2] = map(new_fields.get, field_order)
    return "".join(parts)


def _permute_day(day: date, cipher: FeistelCipher) -> date:
    """Map a date to one with the same formatting properties, so that one pseudonym works in every date format."""

    def get_format_flags(offset: int) -> tuple[bool, ...]:
        """Flag a single-digit day, a single-digit month, a day that could be a month, and a three-letter full month name."""
        candidate = date.fromordinal(_FIRST_DAY + offset)
        return (
            candidate.day < 10,
            candidate.month < 10,
            candidate.day <= 12,
            len(_MONTHS[candidate.month - 1]) == 3,
        )

    offset = day.toordinal() - _FIRST_DAY
    n_days = _LAST_DAY - _FIRST_DAY + 1
    new_offset = cipher.permute(
        "date",
        offset,
        n_days,
        lambda other: get_format_flags(other) == get_format_flags(offset),
    )
    return date.fromordinal(_FIRST_DAY + new_offset)


def _substitution_alphabet(character: str) -> str:
    """Return a character's substitutes: digits, or lowercase letters of its script that round-trip through uppercase."""

    def classify_letter(letter: str) -> tuple[str, bool] | None:
        if letter.isalpha() and letter.upper().lower() == letter:
            return (
                unicodedata.name(letter, "").partition(" ")[0],
                letter.upper() != letter,
            )
        return None

    folded = character.lower() if character.lower().upper() == character else character
    if folded.isascii():
        return (
            digits
            if folded.isdigit()
            else ascii_lowercase if folded.isalpha() else folded
        )
    if not (letter_class := classify_letter(folded)):
        return character
    start = ord(folded) - ord(folded) % _ALPHABET_BLOCK_SIZE
    return "".join(
        letter
        for letter in map(chr, range(start, start + _ALPHABET_BLOCK_SIZE))
        if classify_letter(letter) == letter_class
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, new_digits: Iterable[str]) -> str:
    digit_iter = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


def _permute_digits(domain: str, number: str, cipher: FeistelCipher) -> str:
    return "".join(cipher.permute_choices(domain, number, [digits] * len(number)))


def _luhn_check_digit(payload: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(payload[::-1])
        )
        % 10
    )


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(character, 36))
        for character in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02d}"


_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH_PATTERN = f"(?i:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"

# The regex and pseudonymizer for each PII type. If several are valid at one position, the first listed takes precedence.
FORMATS: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"(?u:[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"[2-6]\d{12,18}|\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
        r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _pseudonymize_phone,
    ),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4),
    "date": (
        rf"{_YEAR_PATTERN}-\d\d-\d\d|{_YEAR_PATTERN}/\d\d/\d\d"
        rf"|(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d?-{_MONTH_PATTERN}-|{_DAY_PATTERN} {_MONTH_PATTERN},? |{_MONTH_PATTERN}\.? {_DAY_PATTERN},? ){_YEAR_PATTERN}",
        _pseudonymize_date,
    ),
}
