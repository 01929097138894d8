"""PII detection: exact rules for four entity types, plus candidate patterns and labelers that vote on them."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from ipaddress import ip_address

# Possible labeler votes.
PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1
LABELERS = ("format", "checksum", "gazetteer", "cue", "surroundings")

# Common given names, and words that mark a capitalised phrase as a location, organisation or title.
GIVEN_NAMES = """ahmed alice ana andrea anna antonio barbara carlos carmen charles chen daniel david elizabeth
    emily emma fatima francisco hans isabel james jane javier jean jennifer jessica john jose joseph juan
    julia karen klaus laura linda lucas luis manuel maria marie martin mary michael michel mohammed nathalie
    olivia patricia paul peter philippe pierre priya richard robert sarah sophie stefan susan thomas ursula
    wei william wolfgang"""
IMPERSONAL_WORDS = (
    "company corporation inc license ltd republic states street united university"
)

# Keywords indicating that the following number or code is not PII.
_NEGATIVE_CUE = re.compile(
    r"(?i)\b(version|release|build|isbn|invoice|order|serial|section|commit|sku)\W{0,5}\Z"
)
_CONTEXT_CHARS = 40


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(text: str) -> bool:
    digits = enumerate(map(int, reversed(extract_digits(text))))
    return (
        sum(sum(divmod(digit << position % 2, 10)) for position, digit in digits) % 10
        == 0
    )


def _has_valid_octets(address: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in address.split(".")
    )


def _is_host_address(text: str) -> bool:
    try:
        return not ip_address(text).is_loopback
    except ValueError:
        return False


def _passes_mod97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 6 and bool(
        re.search("[0-9]", text) and re.search("[A-Za-z]", text)
    )


def _build_keyword_regex(keywords: str) -> str:
    return rf"(?i)\b(?:{'|'.join(keywords.split())})\b"


@dataclass(frozen=True)
class ExactRule:
    """Finds the leftmost non-overlapping matches of `pattern` that pass the `valid` check.

    `screen` is a prefilter regex: only texts that contain it can match. `run` is the repeated character class
    that a match begins with. If no match begins at the start of such a run, none begins later in it, which
    keeps the search linear.
    """

    pattern: str
    screen: str
    valid: Callable[[str], bool]
    run: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else regex
        )
        position = 0
        while match := regex.match(text, position) or run_start_regex.search(
            text, position
        ):
            position = match.end()
            if self.valid(match[0]):
                yield match.span()


EXACT_RULES = {
    "email": ExactRule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        "@",
        lambda _: True,
        run="[A-Za-z0-9._%+-]",
    ),
    "ip": ExactRule(
        r"[0-9]+(?:\.[0-9]+){3}", r"\.[0-9]+\.[0-9]", _has_valid_octets, run="[0-9]"
    ),
    "card": ExactRule(
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9]([\x20-]?[0-9]){13}",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and _passes_luhn(text),
    ),
    "phone": ExactRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


@dataclass(frozen=True)
class EntityKind:
    """Candidate pattern and labeler rules for one entity type.

    `candidate` is a high-recall regex that behaves the same in RE2 and Python. The span is its last matched
    group, or the full match if no group matched. The format labeler votes for spans that match `strict`, and
    the checksum labeler votes for or against based on `checksum`. The gazetteer votes for spans that contain
    a `listed` entry and against those with an `unlisted` one. The cue labeler votes for spans preceded by `cue`.
    """

    candidate: str
    cue: str
    strict: str | None = None
    checksum: Callable[[str], bool] | None = None
    listed: str | None = None
    unlisted: str | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span(match.lastindex or 0)
            for match in re.finditer(self.candidate, text, re.ASCII)
        )

    def votes(self, text: str, start: int, end: int) -> tuple[int, ...]:
        """Return each labeler's vote on a span, in `LABELERS` order."""
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        span = text[start:end]
        after = text[end : end + 8]

        def vote(is_positive, is_negative) -> int:
            return HARMLESS if is_negative else PERSONAL if is_positive else ABSTAIN

        passes_checksum = self.checksum and self.checksum(span)
        # A span is rarely a standalone value if it is part of a longer word or number, or is followed by a unit.
        is_embedded = re.search(r"(\w|\d[./-])\Z", before[-2:]) or re.match(
            r"\w|[./-]\d| (EUR|USD|km|kg)\b", after
        )
        return (
            vote(self.strict and re.fullmatch(self.strict, span), False),
            vote(passes_checksum, self.checksum and not passes_checksum),
            vote(
                self.listed and re.search(self.listed, span),
                self.unlisted and re.search(self.unlisted, span),
            ),
            vote(re.search(self.cue, before), _NEGATIVE_CUE.search(before)),
            vote(False, is_embedded),
        )


_NAME = r"[A-Z][a-zà-ÿ]{1,20}"
_HONORIFIC = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?"
_STREETS = "Street|Avenue|Road|Lane|Drive|Boulevard|Court|Square"
# Access key prefixes used by well-known services.
_KEY_PREFIXES = "AKIA|ASIA|ghp_|gho_|xox[bp]-|sk_live_|AIza"
_SECRET_WORDS = "(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)"

KINDS = {
    "email": EntityKind(
        candidate=r"\b[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[\w-]+)+",
        cue=_build_keyword_regex("e?-?mail contact write reach courriel correo"),
        strict=r".*\W[A-Za-z]{2,6}",
        listed=r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)\Z",
    ),
    "ip": EntityKind(
        candidate=r"\b(?:\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})\b",
        cue=_build_keyword_regex("ip ipv[46] host server client address"),
        strict=r"(?i)[23f][0-9a-f]{3}:.*|[\d.]+",
        checksum=_is_host_address,
    ),
    "card": EntityKind(
        candidate=r"\b(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})\b",
        cue=_build_keyword_regex(
            "card visa mastercard amex credit debit karte carte tarjeta"
        ),
        strict=r"(\d\D?){15,16}",
        checksum=_passes_luhn,
        # Issuer (IIN) prefixes of the major card networks.
        listed=r"\A(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    ),
    "phone": EntityKind(
        candidate=r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}\b|\b\d{10,11}\b",
        cue=_build_keyword_regex(
            "phone tel telephone call mobile cell fax telefon téléphone teléfono"
        ),
        strict=r"(\+\d{1,3}[ .-]?)?(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        checksum=lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
    "iban": EntityKind(
        candidate=r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        cue=_build_keyword_regex("iban account konto compte cuenta"),
        checksum=_passes_mod97,
        listed=r"\A(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    "national_id": EntityKind(
        candidate=r"\b\d{3}[ -]\d\d[ -]\d{4}\b",
        cue=_build_keyword_regex("ssn social security taxpayer"),
        strict=r"\d{3}-\d\d-\d{4}",
        checksum=lambda text: not re.match(r"000|666|9|....00|.*0000\Z", text),
    ),
    "secret": EntityKind(
        candidate=rf"""{_SECRET_WORDS}["']? ?[=:] ?["']?([\w+/-]{{6,}}=?=?)|\b((?:{_KEY_PREFIXES})[\w-]{{16,}})""",
        cue=rf"{_SECRET_WORDS}\W+\Z",
        strict=r"[0-9a-f]{16,}|[A-Z0-9]{20}|[\w+/-]{32,}=*",
        checksum=lambda text: _looks_random(text)
        or len(set(text)) >= 10
        and text.isupper(),
        listed=rf"\A({_KEY_PREFIXES})",
        unlisted="(?i)changeme|placeholder|redacted|xxxxxx",
    ),
    "name": EntityKind(
        candidate=rf"\b{_HONORIFIC} ({_NAME}(?: {_NAME})?)|\b(?:(?:Dear|Contact|Hi) )?({_NAME} {_NAME})",
        cue=rf"(\b{_HONORIFIC}|(?i:\b(name is|name:|dear|signed|regards,|contact)))\s*\Z",
        strict=rf"{_NAME}",
        listed=rf"(?i)\A({'|'.join(GIVEN_NAMES.split())})\b",
        unlisted=_build_keyword_regex(IMPERSONAL_WORDS),
    ),
    "address": EntityKind(
        candidate=rf"\b\d{{1,5}}(?: {_NAME}){{1,3}} (?:{_STREETS}|St|Ave|Rd)\b",
        cue=_build_keyword_regex("lives? address resides? ship deliver"),
        strict=rf"[1-9]\d{{0,3}}( {_NAME}){{1,2}} ({_STREETS})",
        listed=rf"({_STREETS}|Ave|Rd)\Z",
    ),
}
