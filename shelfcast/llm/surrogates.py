"""Column expressions that generate a keyed surrogate for an entity and format it to match a mention."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from shelfcast.llm.entities import ALPHANUMERIC, GIVEN_NAMES, API_KEY_PREFIX

# Consonants and vowels of each script. Letters of other scripts are replaced by Latin ones.
_LATIN_ALPHABET = ("bcdfghjklmnprstvwz", "aeiou")
_SCRIPT_ALPHABETS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфх", "аеиоу"),
    r"\p{IsGreek}": ("βγδζθκλμνπρτφχ", "αειοω"),
}
# Suffixes that mark gender in Russian and Greek surnames.
_GENDERED_SUFFIX_PATTERN = (
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]|[ηήαά])$"
)
_FORMAT_PRESERVING_KINDS = ("email", "phone", "card", "ssn", "iban", "ipv6")


def given_name_surrogate(name: Column, key: str) -> Column:
    """Map a given name to the next name of the same script and gender in a keyed cyclic permutation.

    A large corpus contains every listed name, so there are no unused names to sample from. The cycle
    guarantees a one-to-one mapping in which no name maps to itself.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda given_name: hashlib.sha256(
                f"{key}|{given_name}".encode()
            ).digest(),
        )
        successors |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return str_to_map(lit(",".join(map(":".join, successors.items()))))[name]


class SurrogateGenerator:
    """Generates a candidate surrogate from the SHA-256 of a key, attempt number, ``kind`` and canonical ``value``."""

    def __init__(self, key: str, attempt: int):
        self.key, self.attempt = key, attempt
        self.kind = col("kind")
        self.value = col("value")

    def surrogate(self) -> Column:
        """Generate a canonical value of the same kind and format."""
        generators = {
            "surname": self._surname,
            "email": self._email,
            "phone": self._phone,
            "street": self._street,
            "card": self._card,
            "iban": self._iban,
            "ipv4": self._ipv4,
        }
        branches = (
            when(self.kind == kind, generate()) for kind, generate in generators.items()
        )
        return coalesce(*branches, self._after(f"^(?:{API_KEY_PREFIX})"))

    def placeholder(self) -> Column:
        """Return a ``[kind-digest]`` fallback for entities whose format has no unused values left."""
        return format_string(
            "[%s-%s]", self.kind, substring(self._digest(self.value, lit(0)), 1, 32)
        )

    def _digest(self, text: Column, index: Column) -> Column:
        return sha2(
            concat_ws(
                "|",
                lit(f"{self.key}|{self.attempt}"),
                self.kind,
                index.cast("string"),
                text,
            ),
            256,
        )

    def _number(self, text: Column, index: Column, modulus: Column) -> Column:
        return (
            conv(substring(self._digest(text, index), 1, 7), 16, 10).cast("int")
            % modulus
        )

    def _scrambled(self, text: Column, pronounceable: bool = False) -> Column:
        """Replace every digit and letter, preserving character class, script and case. Hexadecimal stays hexadecimal."""

        def scramble_character(character: Column, index: Column) -> Column:
            def alternate_letters(consonants: str, vowels: str) -> Column:
                return when(index % 2 == 0, consonants).otherwise(vowels)

            alphabet = when(character.rlike(r"\d"), "0123456789")
            if pronounceable:
                for script, letter_groups in _SCRIPT_ALPHABETS.items():
                    alphabet = alphabet.when(
                        character.rlike(script), alternate_letters(*letter_groups)
                    )
                alphabet = alphabet.otherwise(alternate_letters(*_LATIN_ALPHABET))
            else:
                alphabet = alphabet.when(
                    text.rlike("[g-zG-Z]"), "".join(_LATIN_ALPHABET)
                ).otherwise("abcdef")
            replacement = substring(
                alphabet, self._number(text, index, length(alphabet)) + 1, 1
            )
            return when(
                character.rlike(f"[{ALPHANUMERIC}]"),
                _match_case(character, replacement),
            ).otherwise(character)

        return array_join(transform(split(text, ""), scramble_character), "")

    def _after(self, prefix_pattern: str) -> Column:
        suffix = regexp_replace(self.value, prefix_pattern, "")
        return concat(
            regexp_extract(self.value, prefix_pattern, 0), self._scrambled(suffix)
        )

    def _surname(self) -> Column:
        """Scramble the stem and preserve the gendered suffix. Retries lengthen the stem, since short stems run out."""
        stem = regexp_replace(self.value, _GENDERED_SUFFIX_PATTERN, "")
        stem = concat(stem, repeat(substring(stem, -1, 1), self.attempt // 2))
        return concat(
            self._scrambled(stem, pronounceable=True),
            regexp_extract(self.value, _GENDERED_SUFFIX_PATTERN, 0),
        )

    def _email(self) -> Column:
        """Scramble an e-mail address, preserving the top-level domain. Equal domains get the same surrogate domain."""
        local_part = substring_index(
            self._scrambled(self.value, pronounceable=True), "@", 1
        )
        domain = self._scrambled(
            regexp_extract(self.value, r"@.*\.", 0), pronounceable=True
        )
        return concat(local_part, domain, substring_index(self.value, ".", -1))

    def _phone(self) -> Column:
        """Scramble a phone number, preserving the start of the country code. North American area codes never start with 0 or 1."""
        return regexp_replace(self._after(r"^\+\d\d"), "^[01]", "5")

    def _street(self) -> Column:
        """Scramble an address, preserving the street type. Equal street names get the same surrogate name."""
        house_number = regexp_replace(
            substring_index(self._scrambled(self.value), " ", 1), "^0", "1"
        )
        street_name = self._scrambled(
            regexp_extract(self.value, " .* ", 0), pronounceable=True
        )
        return concat(house_number, street_name, substring_index(self.value, " ", -1))

    def _card(self) -> Column:
        """Scramble a card number, preserving the network digit. It passes the Luhn check if and only if the original does."""
        payload = regexp_replace(self._after(r"^\d"), r"\d$", "")
        check_digit = pmod(
            _luhn_sum(self.value) - _luhn_sum(concat(payload, lit("0"))), lit(10)
        )
        return concat(payload, check_digit.cast("string"))

    def _iban(self) -> Column:
        """Scramble the account number, preserving the country code and recomputing the check digits."""
        country = substring(self.value, 1, 2)
        account = self._scrambled(substring(self.value, 5, 34))
        numeric_codes = transform(
            split(concat(account, country, lit("00")), ""),
            lambda character: conv(character, 36, 10),
        )
        remainder = aggregate(
            numeric_codes,
            lit(0),
            lambda acc, x: concat(acc.cast("string"), x).cast("int") % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    def _ipv4(self) -> Column:
        """Scramble each octet, preserving its number of digits."""

        def scramble_octet(octet: Column, index: Column) -> Column:
            min_value, range_size = (
                element_at(lit(lookup), length(octet))
                for lookup in ([1, 10, 100], [9, 90, 155])
            )
            return (min_value + self._number(self.value, index, range_size)).cast(
                "string"
            )

        return array_join(transform(split(self.value, r"\."), scramble_octet), ".")


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's separators, case and any prefix dropped from its canonical value."""
    alphanumerics = regexp_replace(surrogate, f"[^{ALPHANUMERIC}]", "")

    def replace_character(character: Column, index: Column) -> Column:
        offset_from_end = regexp_count(
            substr(mention, index + 1), lit(f"[{ALPHANUMERIC}]")
        )
        should_replace = character.rlike(f"[{ALPHANUMERIC}]") & (
            offset_from_end <= length(alphanumerics)
        )
        return when(
            should_replace,
            _match_case(character, substring(alphanumerics, -offset_from_end, 1)),
        ).otherwise(character)

    return (
        when(surrogate.startswith("["), surrogate)
        .when(
            kind.isin(*_FORMAT_PRESERVING_KINDS),
            array_join(transform(split(mention, ""), replace_character), ""),
        )
        .when(
            kind.isin("given_name", "surname"),
            _match_case(substring(mention, -1, 1), surrogate),
        )
        .otherwise(surrogate)
    )


def _match_case(character: Column, text: Column) -> Column:
    return when(character.rlike(r"\p{Lu}"), upper(text)).otherwise(text)


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
