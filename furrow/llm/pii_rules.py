"""PII detection rules: strict patterns, loose candidate patterns, and labelers that vote on the candidates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.spans import let, find_matches, make_span

# Possessive quantifiers and lookbehinds keep matching linear-time on long inputs without changing the matches.
_STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
STRICT_KINDS = tuple(_STRICT_PATTERNS)

_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,30}+"
# If multiple patterns match at the same position, the first one listed takes precedence.
_CANDIDATE_PATTERNS = {
    "email": rf"[\p{{L}}0-9._%+-]{{1,64}}+{_AT}[\p{{L}}0-9-]{{1,63}}+(?:{_DOT}[\p{{L}}0-9-]{{1,63}}+){{1,8}}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}|\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}",
    "card": r"\d{4}(?:[ .-]\d{4}){3}|\d{13,19}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3,4})[ .-]?\d{3,4}[ .-]?\d{4}",
    "address": rf"\d{{1,5}}(?: {_CAPITALIZED}){{2,4}}",
    "birth_date": r"\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "name": rf"{_CAPITALIZED}(?: \p{{Lu}}\.)? {_CAPITALIZED}(?! {_CAPITALIZED})",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "secret": r"(?=[\w-]{20})(?=[A-Za-z_-]{0,64}+\d)(?=[\d_-]{0,64}+[A-Za-z])[\w-]{20,256}+",
}
KINDS = tuple(_CANDIDATE_PATTERNS)

_FORMAT_PATTERNS = {
    "email": r"\p{L}{2}$",
    "ip": r"^[1-9]\d|:",
    "card": r"^(?:\d{4}\D?){3}\d{3,4}$",
    "phone": r"^[+(]|^\d+[.-]\d+[.-]\d+$",
    "iban": r"\d{4} ?\d{4}",
    "name": r" \p{Lu}\. ",
    "national_id": r"^\d{3}-",
    "secret": r"^(?=.*[A-Z])(?=.*[a-z]).*[A-Za-z0-9]{20}",
}

# Gazetteers: common given names, street types, top-level domains, calling codes,
# card issuer prefixes, IBAN country codes and well-known API key prefixes.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Barbara Bob Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth Emily "
    "Emma Fatima Francisco George Hans Isabel James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen "
    "Klaus Laura Linda Lisa Luis Lukas Maria María Marie Mark Mary Matthew Michael Mohammed Nancy Olivia Patricia "
    "Paul Peter Pierre Priya Raj Richard Robert Sarah Sophie Stefan Susan Thomas Ursula Wei William Yuki"
)
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
_TOP_LEVEL_DOMAINS = "ca com de edu es eu fr gov in info io it net nl org uk"
_CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91"
_CARD_PREFIXES = "34 37 4 51 52 53 54 55 6011 65"
_IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-"

# Preceding keywords that indicate each kind of PII, and keywords that indicate non-PII numbers and names.
_CONTEXT_KEYWORDS = {
    "email": "contact e-mail email mail write",
    "ip": "address client host ip server",
    "card": "amex card credit debit mastercard visa",
    "phone": "call cell fax mobile phone tel telefon telephone téléphone teléfono",
    "address": "address deliver live lives resides ship",
    "birth_date": "birth birthday born dob geboren",
    "iban": "account bank iban konto transfer",
    "name": "contact dear name patient regards signed sincerely",
    "national_id": "security social ssn taxpayer",
    "secret": "api_key apikey bearer key passwd password secret token",
}
_NON_PII_KEYWORDS = "build checksum commit hash invoice isbn md5 order release serial sha sha1 sha256 sku ticket version"
_TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra"

LABELERS = ("layout", "check_digits", "gazetteer", "cue", "harmless_cue", "title")


def sure_spans(text: Column) -> Column:
    """Find emails, IPv4 addresses, Luhn-valid cards and international phone numbers, ordered by kind and start."""
    validators = {
        "email": lambda _: F.lit(True),
        "ip": _is_ipv4,
        "card": _is_card,
        "phone": lambda value: F.length(_digits(value)).between(9, 15),
    }
    prefilters = {"email": text.contains("@"), "phone": text.contains("+")}

    def find_spans(kind: str, has_digit: Column) -> Column:
        valid = F.filter(
            find_matches(text, _STRICT_PATTERNS[kind]),
            lambda match: validators[kind](match["value"]),
        )
        spans = F.transform(valid, lambda match: make_span(F.lit(kind), match))
        return F.when(prefilters.get(kind, has_digit), spans).otherwise(F.array())

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: F.concat(
            *(find_spans(kind, has_digit) for kind in _STRICT_PATTERNS)
        ),
    )


def find_candidates(text: Column) -> Column:
    """Find PII candidates, each with the :func:`find_matches` fields, a ``kind`` and ``votes`` from ``LABELERS``."""
    combined_pattern = rf"(?<![\p{{L}}0-9_])(?:{'|'.join(_CANDIDATE_PATTERNS.values())})(?![\p{{L}}0-9_])"

    def with_kind(match: Column) -> Column:
        kinds = (
            F.when(match["value"].rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _CANDIDATE_PATTERNS.items()
        )
        return match.withField("kind", F.coalesce(*kinds))

    candidates = F.transform(find_matches(text, combined_pattern), with_kind)
    return F.transform(
        candidates,
        lambda candidate: candidate.withField("votes", _labeler_votes(candidate)),
    )


def _labeler_votes(candidate: Column) -> Column:
    """Return one vote per labeler: 1 for PII, -1 for non-PII, or 0 to abstain."""
    kind = candidate["kind"]
    value = candidate["value"]
    left_context = candidate["before"]

    def select_by_kind(checks: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(kind == name, check) for name, check in checks.items())
        )

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}}){_any_of(keywords)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*\z"
        )

    has_title = (kind == "name") & left_context.rlike(rf"\b{_any_of(_TITLES)}\.? \z")
    check_digits = {
        "ip": F.when(~value.contains(":"), _is_ipv4(value)),
        "card": _is_card(value),
        "iban": _is_iban(value),
        "national_id": ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    }
    gazetteer = {
        "email": F.when(value.rlike(rf"(?i)\W{_any_of(_TOP_LEVEL_DOMAINS)}$"), True),
        "card": value.rlike(f"^{_any_of(_CARD_PREFIXES)}"),
        "phone": F.when(value.rlike(rf"^\+{_any_of(_CALLING_CODES)}"), True),
        "address": value.rlike(rf" {_any_of(_STREET_TYPES)}(?: |$)"),
        "iban": value.rlike(f"^{_any_of(_IBAN_COUNTRIES)}"),
        "name": F.when(value.rlike(rf"^({_any_of(_GIVEN_NAMES)}) (?!\1$)"), True).when(
            ~has_title, False
        ),
        "secret": F.when(value.rlike(f"^{_any_of(_KEY_PREFIXES)}"), True),
    }
    votes = (
        F.when(
            select_by_kind(
                {
                    name: value.rlike(pattern)
                    for name, pattern in _FORMAT_PATTERNS.items()
                }
            ),
            True,
        ),
        select_by_kind(check_digits),
        select_by_kind(gazetteer),
        F.when(
            select_by_kind(
                {
                    name: is_preceded_by(keywords)
                    for name, keywords in _CONTEXT_KEYWORDS.items()
                }
            ),
            True,
        ),
        F.when(is_preceded_by(_NON_PII_KEYWORDS), False),
        F.when(has_title, True),
    )
    return F.array(*(F.coalesce(vote.cast("int") * 2 - 1, F.lit(0)) for vote in votes))


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(
        F.replace(value, F.lit(" "), F.lit("")), "^(.{4})(.*)", "$2$1"
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1
