"""PII entity kinds, with their detection patterns and surrogate generators."""

import hashlib
import hmac
import ipaddress
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple, TypeVar

import regex

from echosift.llm.names import (
    FEMALE,
    FEMININE_ENDINGS,
    GIVEN,
    MALE,
    SURNAME,
    same_script_letters,
    detect_script,
)

Option = TypeVar("Option")


class Mention(NamedTuple):
    """An entity span in code point offsets. ``value`` is the canonical form, independent of formatting."""

    start: int
    end: int
    kind: str
    value: str


class KeyedRandom:
    """A pseudorandom generator that is reproducible only with the key. ``attempt`` counts rejected surrogates."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int) -> None:
        self.kind, self.attempt = kind, attempt
        self._state = hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256")

    def choose(self, options: Sequence[Option]) -> Option:
        """Advance the state and return one of ``options``."""
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]

    def like(self, text: str) -> str:
        """Randomize digits and letters, preserving format, case and script. Hexadecimal input stays hexadecimal."""
        is_hexadecimal = regex.fullmatch(r"(?=.*\d)[\da-fA-F:]+", text)

        def randomize_character(character: str) -> str:
            if character.isdecimal():
                return chr(ord(character) - int(character) + self.choose(range(10)))
            if not character.isalpha():
                return character
            letter = self.choose(
                "abcdef" if is_hexadecimal else same_script_letters(character)
            )
            return letter.upper() if character.isupper() else letter

        return "".join(map(randomize_character, text))


class EntityKind(NamedTuple):
    """The ``value`` group of ``pattern`` is the text to replace. ``canonical`` returns None for a false positive."""

    pattern: str
    canonical: Callable[[str], str | None]
    invent: Callable[[str, KeyedRandom], str]


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _luhn_digit(payload: str) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted_digits) % 10)


def _normalize_ip_address(written: str) -> str | None:
    try:
        return ipaddress.ip_address(written).compressed
    except ValueError:
        return None


def _generate_email(value: str, draws: KeyedRandom) -> str:
    # A very short address has few surrogates of the same length, so lengthen it gradually on retries.
    prefix, _, tld = value.rpartition(".")
    return f"{draws.like('a' * (draws.attempt // 3) + prefix)}.{tld}"


def _generate_iban(value: str, draws: KeyedRandom) -> str:
    account = draws.like(value[4:])
    return f"{value[:2]}{98 - _iban_remainder(f'{value[:2]}00{account}'):02}{account}"


def _generate_card(value: str, draws: KeyedRandom) -> str:
    payload = value[:2] + draws.like(value[2:-1])
    return payload + _luhn_digit(payload)


def _generate_ssn(_: str, draws: KeyedRandom) -> str:
    return f"{draws.choose(range(1, 666)):03}{draws.choose(range(1, 100)):02}{draws.choose(range(1, 10_000)):04}"


def _generate_ipv4(_: str, draws: KeyedRandom) -> str:
    return ".".join(
        str(draws.choose(range(1, limit))) for limit in (224, 256, 256, 255)
    )


def _generate_phone(value: str, draws: KeyedRandom) -> str:
    # Neither an area code nor an exchange starts with 0 or 1.
    return "".join(
        draws.choose(string.digits[2 * (index in (0, 3)) :])
        for index in range(len(value))
    )


def _generate_name(value: str, draws: KeyedRandom) -> str:
    script, kind = detect_script(value), draws.kind
    if script is None:
        return draws.like(value + value[0] * (draws.attempt // 2))
    if kind == GIVEN:
        kind = FEMALE if value.endswith(FEMININE_ENDINGS) else MALE
    if kind == SURNAME:
        endings = script.surname_endings[
            FEMALE if value.endswith(tuple(script.surname_endings[FEMALE])) else MALE
        ]
    elif draws.attempt:
        endings = script.given_endings[kind]
    else:
        return draws.choose(script.given_names[kind])
    letter_sets = [script.consonants, script.vowels] * (2 + draws.attempt // 2) + [
        script.consonants
    ]
    return "".join(map(draws.choose, [*letter_sets, endings]))


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
# When two mentions have the same span, the kind listed first takes precedence.
KINDS = {
    "email": EntityKind(
        r"(?<![\w.%+-])(?P<value>[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
        str.lower,
        _generate_email,
    ),
    "secret": EntityKind(
        r"\b(?:A[KS]IA(?P<value>[0-9A-Z]{16})\b|(?:gh[pousr]_|sk_live_|sk-|xox[abp]-)(?P<value>[\w-]{20,}))"
        r"|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*(?P<value>[A-Za-z0-9+/=]++(?:\s*\n\s*[A-Za-z0-9+/=]++)*+)"
        rf"""|{_SECRET_NAME}["']? ?(?:= ?|: ?(?=\S{{0,64}}[0-9]))["']?(?P<value>[^\s"']{{6,}})""",
        str,
        lambda value, draws: draws.like(value + "0" * (draws.attempt // 3)),
    ),
    "iban": EntityKind(
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        lambda written: (
            _strip_non_alphanumeric(written)
            if _iban_remainder(_strip_non_alphanumeric(written)) == 1
            else None
        ),
        _generate_iban,
    ),
    "card": EntityKind(
        r"(?<!\w|[0-9]\.)(?P<value>[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        lambda written: (
            _strip_non_alphanumeric(written)
            if _luhn_digit(_strip_non_alphanumeric(written)[:-1]) == written[-1]
            else None
        ),
        _generate_card,
    ),
    "ssn": EntityKind(
        r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)",
        _strip_non_alphanumeric,
        _generate_ssn,
    ),
    "ipv4": EntityKind(
        rf"(?<!\w|[0-9]\.)(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
        str,
        _generate_ipv4,
    ),
    "ipv6": EntityKind(
        r"(?<![\w:])(?=[a-fA-F:]{0,38}[0-9])(?P<value>[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){1,7})(?!:?\w)",
        _normalize_ip_address,
        lambda value, draws: ipaddress.ip_address(draws.like(value)).compressed,
    ),
    "phone": EntityKind(
        r"(?<![\w+])(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b"
        r"|(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(?P<value>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})\b(?!\.[0-9])"
        r"|(?<![\w.,-])0(?P<value>[1-9][0-9]{1,3}(?:[ -][0-9]{3,4}[ -][0-9]{4}|[ /-][0-9]{6,8}))\b(?![.,][0-9])",
        _strip_non_alphanumeric,
        _generate_phone,
    ),
}
_PATTERNS = {name: regex.compile(kind.pattern) for name, kind in KINDS.items()}
_PUNCTUATED = {"iban", "card", "ssn", "phone"}

# Trailing letters of a Russian or Greek name that are replaced when it is inflected for another grammatical case.
_ENDING_LETTERS = "айяς"

# RE2 pattern. A text that does not match it contains no mention of any kind in KINDS.
MENTION_PREFILTER = r"[0-9@=_]|A[KS]IA|sk-|xox|PRIVATE KEY"


def find_mentions(text: str) -> list[Mention]:
    """Return the fixed-format mentions in a text, sorted by position."""
    return remove_overlaps(_find_structured_mentions(text))


def remove_overlaps(candidates: Iterable[Mention]) -> list[Mention]:
    """Sort mentions by position and drop overlaps, preferring the earlier start and then the longer span."""
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def invent(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate for an entity, in the same canonical form."""
    return (KINDS[kind].invent if kind in KINDS else _generate_name)(
        value, KeyedRandom(key, kind, value, attempt)
    )


def format_surrogate(
    written: str, kind: str, surrogate: str, value: str | None = None
) -> str:
    """Apply a mention's punctuation or letter case to a surrogate, plus any suffix that inflects a name's ``value``."""
    if kind in _PUNCTUATED:
        characters = iter(surrogate)
        return "".join(
            next(characters) if character.isalnum() else character
            for character in written
        )
    if kind not in KINDS and value not in (None, written.lower()):
        surrogate = (
            surrogate.rstrip(_ENDING_LETTERS)
            + written[len(commonprefix([written.lower(), value])) :]
        )
    if written.isupper():
        return surrogate.upper()
    return surrogate if kind in KINDS else surrogate.capitalize()


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    for name, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            if value := KINDS[name].canonical(match["value"]):
                yield Mention(*match.span("value"), name, value)
