"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is matched by a regex, validated, and mapped to a valid value of the same kind by a keyed permutation.
Card numbers remain card numbers and dates remain dates. The mapping is deterministic across documents and
collision-free, and requires no lookup table or shuffle.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from beatcast.llm.feistel import FeistelCipher
from beatcast.llm.text import map_text_chunks

MONTHS = "January February March April May June July August September October November December".split()
# Dates outside these two centuries do not relate to living people.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Valid area, group and serial numbers for a US social security number.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_MONTH_PATTERN = "|".join(MONTHS)
# Maps each date pattern to the field orders to try when parsing it.
DATE_FORMATS = {
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}": ("ymd",),
    r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{2}-[0-9]{2}-[0-9]{4}": ("mdy", "dmy"),
    rf"[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}|[0-9]{{1,2}} (?:{_MONTH_PATTERN}) [0-9]{{4}}": (
        "dmy",
    ),
    rf"(?:{_MONTH_PATTERN}) [0-9]{{1,2}},? [0-9]{{4}}": ("mdy",),
}
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(SPAN_TYPE)})


def pseudonymize(text: Column | str, key: bytes, *, restore: bool = False) -> Column:
    """Return a struct of the pseudonymized ``text`` and the replaced ``spans`` (kind, start, end).

    Covers email addresses (the local part), IBANs and card numbers with a valid checksum, US social security numbers,
    phone numbers, IPv4 addresses and valid dates from 1900 to 2099. Matches that fail validation are left unchanged.
    Spans are zero-based code point offsets into the input. Null text stays null and has no spans. Text is never
    truncated.

    With ``restore``, the same key reverses the mapping. Restored dates keep their field order but may gain or lose a
    leading zero. Slash-separated dates are parsed month first whenever that gives a valid date.
    """
    if not key:
        raise ValueError("Pseudonyms need a secret key")
    cipher = FeistelCipher(key, backward=restore)

    def pseudonymize_chunk(texts: pa.Array) -> pa.Array:
        rows = zip(
            texts.to_pylist(), pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        )
        return pa.array(
            [
                replace_pii(value, cipher) if maybe_pii else (value, [])
                for value, maybe_pii in rows
            ],
            RESULT_TYPE,
        )

    result = map_text_chunks(
        text,
        pseudonymize_chunk,
        "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>",
    )
    return result.withField("text", when(isnotnull(text), result["text"]))


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace the PII in a single text and return the new text with the replaced spans."""
    segments = []
    spans = []
    last_end = 0
    search_pos = 0
    while match := PII_PATTERN.search(text, search_pos):
        pseudonym = PII_KINDS[match.lastgroup][1](match[0], cipher)
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        segments += [text[last_end : match.start()], pseudonym]
        spans.append((match.lastgroup, *match.span()))
        last_end = search_pos = match.end()
    return "".join(segments) + text[last_end:], spans


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    local_part, domain = value.split("@")
    symbols = [
        symbol.lower() if symbol.isascii() else symbol
        for symbol in local_part
        if symbol.isalnum()
    ]
    if not symbols:
        return None
    permuted = cipher.permute_symbols(
        symbols,
        [_get_alphabet(symbol) for symbol in symbols],
        f"email {domain.lower()}",
    )
    char_pairs = zip(_replace_symbols(local_part, permuted, str.isalnum), local_part)
    return (
        "".join(
            new.upper() if old in ascii_uppercase else new for new, old in char_pairs
        )
        + f"@{domain}"
    )


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    def compute_check_digits(account: Iterable[str]) -> str:
        return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in (*account, *value[:2]))) * 100 % 97:02}"

    account = value[4:].replace(" ", "")
    if len(account) < 11 or compute_check_digits(account) != value[2:4]:
        return None
    permuted = cipher.permute_symbols(
        account, [_get_alphabet(symbol) for symbol in account], f"iban {value[:2]}"
    )
    return _replace_symbols(
        value, [*value[:2], *compute_check_digits(permuted), *permuted], str.isalnum
    )


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    def compute_luhn_digit(payload: str) -> str:
        products = (
            int(digit) * (2 - index % 2)
            for index, digit in enumerate(reversed(payload))
        )
        return str(-sum(product // 10 + product % 10 for product in products) % 10)

    number = re.sub("[ -]", "", value)
    if compute_luhn_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _replace_symbols(value, payload + compute_luhn_digit(payload))


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_symbols(parts, SSN_PARTS, "ssn"))


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    A North American number maps to the same digits with or without its leading 1.
    """
    number = re.sub("[^0-9]", "", value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = 2 if re.match(r"\+[2-9]", value) else len(number) - 10
    return _replace_symbols(
        value,
        number[:prefix_length]
        + _permute_digits(number[prefix_length:], cipher, "phone"),
    )


def _pseudonymize_ip(value: str, cipher: FeistelCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    ranges = [OCTETS_BY_WIDTH[len(octet)] for octet in value.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ip")))


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    for field_order in next(
        orders
        for pattern, orders in DATE_FORMATS.items()
        if re.fullmatch(pattern, value)
    ):
        fields = dict(zip(field_order, re.findall(r"\w+", value)))
        has_month_name = fields["m"] in MONTHS
        try:
            day = date(
                int(fields["y"]),
                MONTHS.index(fields["m"]) + 1 if has_month_name else int(fields["m"]),
                int(fields["d"]),
            )
        except ValueError:
            continue
        if day.toordinal() not in DATE_ORDINALS:
            return None
        day = date.fromordinal(
            *cipher.permute_symbols([day.toordinal()], [DATE_ORDINALS], "date")
        )
        width = 1 if has_month_name or 1 in (len(fields["m"]), len(fields["d"])) else 2
        month = MONTHS[day.month - 1] if has_month_name else f"{day.month:0{width}}"
        new_fields = {"y": day.year, "m": month, "d": f"{day.day:0{width}}"}
        return re.sub(r"\w+", "{}", value).format(
            *(new_fields[field] for field in field_order)
        )
    return None


def _get_alphabet(symbol: str) -> str:
    """Return the replacement alphabet for a symbol.

    A non-ASCII symbol uses the characters of the same Unicode category in its block of 128 code points.
    """
    if symbol.isascii():
        return next(
            alphabet
            for alphabet in (digits, ascii_lowercase, ascii_uppercase)
            if symbol in alphabet
        )
    block_chars = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(
        char
        for char in block_chars
        if unicodedata.category(char) == unicodedata.category(symbol)
    )


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.permute_symbols(number, [digits] * len(number), tweak))


def _replace_symbols(
    value: str, symbols: Iterable[str], is_symbol: Callable[[str], bool] = str.isdigit
) -> str:
    """Replace the symbols in ``value`` in order, preserving punctuation."""
    replacements = iter(symbols)
    return "".join(next(replacements) if is_symbol(char) else char for char in value)


# Maps each PII kind to its regex and the function that pseudonymizes a valid match.
PII_KINDS = {
    "email": (
        r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": (
        r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})",
        _pseudonymize_card,
    ),
    "ssn": (r"(?<![0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-[0-9])", _pseudonymize_ssn),
    "ip": (r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])", _pseudonymize_ip),
    "date": ("|".join(DATE_FORMATS), _pseudonymize_date),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+1(?:[ .-]?[0-9]){10}"
        r"|\+[2-9][0-9]{0,2}(?: \([0-9]{1,4}\))?(?:[ -]?[0-9]){6,12}(?![./-][0-9])",
        _pseudonymize_phone,
    ),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_KINDS.items()
)
# A match must not be adjacent to an ASCII letter or digit, except for a trailing ISO 8601 time such as "T09:30".
PII_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{_PII_ALTERNATION})(?:(?![A-Za-z0-9])|(?=T[0-9]{{2}}:))"
)
