"""Synthetic labelled findings to bootstrap secret scanning until a team has triaged its own.

All values are generated from hashes of row ids. None is, or ever was, a real credential.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from scoresheet.llm import secret_words as words

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits


class _RandomExpressions:
    """Builder for SQL expressions that yield independent pseudorandom values per row ``id``."""

    def __init__(self) -> None:
        self._salts = itertools.count()

    def number(self, low: int, high: int, seed_expr: str = "0") -> str:
        """Return SQL for a random integer from ``low`` to ``high``, inclusive."""
        return f"int({low} + pmod(xxhash64(id, {next(self._salts)}, {seed_expr}), {high - low + 1}))"

    def either(self, *options: str) -> str:
        """Return SQL that picks one of the given expressions at random."""
        return (
            f"element_at(array({', '.join(options)}), {self.number(1, len(options))})"
        )

    def word(self, options: Sequence[str]) -> str:
        """Return SQL that picks a random string. Options cannot contain pipes or single quotes."""
        return f"split_part('{'|'.join(options)}', '|', {self.number(1, len(options))})"

    def text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        """Return SQL for a random string of characters from ``alphabet``."""
        positions = f"sequence(1, {self.number(min_length, max_length or min_length)})"
        char = f"substr('{alphabet}', {self.number(1, len(alphabet), 'place')}, 1)"
        return f"array_join(transform({positions}, place -> {char}), '')"


def _finding_templates(rng: _RandomExpressions) -> list[tuple[bool, str, str, str]]:
    """Return each finding type's label and SQL for its value and the text before and after it."""

    def word() -> str:
        return rng.either(rng.word(words.DICTIONARY), rng.text(ascii_lowercase, 2, 9))

    def filler() -> str:
        return f"concat_ws(' ', '', {word()}, {word()}, {word()}, '')"

    def assignment(names: Sequence[str]) -> str:
        name = (
            f"{rng.word(['', '', '', 'api_', 'db_', 'client.'])} || {rng.word(names)}"
        )
        separator = rng.word(["=", "=", " = ", ": ", '="', ' = "', '": "'])
        return f"{filler()} || {rng.either(name, f'upper({name})')} || {separator}"

    def dict_word() -> str:
        return rng.word(words.DICTIONARY)

    hex_text = rng.either(rng.text(_HEX, 12, 32), rng.text(_HEX, 32, 64))
    random_value = rng.either(
        hex_text,
        hex_text,
        f"upper({hex_text})",
        rng.text(_ALPHANUMERIC, 16, 64),
        f"{rng.text(_ALPHANUMERIC + '+/', 22, 86)} || '=='",
    )
    access_key = f"{rng.word(['AKIA', 'ASIA'])} || " + rng.either(
        rng.text(ascii_uppercase + digits, 16), rng.text(ascii_uppercase, 16)
    )
    issued_credential = rng.either(
        f"{rng.word(['ghp_', 'glpat-', 'xoxb-', 'sk_live_', 'sk-', 'AIza'])}"
        f" || {rng.text(_ALPHANUMERIC, 35, 48)}",
        f"'eyJ' || concat_ws('.', {', '.join(rng.text(_ALPHANUMERIC, 20, 60) for _ in range(3))})",
        f"'-----BEGIN PRIVATE KEY-----' || {rng.text(_ALPHANUMERIC + '+/', 64, 400)}",
    )
    password = rng.either(
        rng.text(_ALPHANUMERIC + "!#$%*", 8, 20),
        f"{random_value} || {rng.text('!#$%*.', 1, 3)}",
        f"initcap({rng.text(ascii_lowercase, 6, 9)}) || {rng.text(digits + '!', 2, 4)}",
    )
    placeholder = rng.either(
        f"concat_ws({rng.word(['_', '-', '.', ''])}, {dict_word()}, {dict_word()}, {dict_word()})",
        f"upper(concat_ws('_', 'your', {dict_word()}, {dict_word()}))",
        f"repeat({rng.word('xX*0')}, {rng.number(8, 40)})",
        f"{rng.word(['ghp_', 'sk-', 'AKIA'])} || repeat('X', {rng.word(['16', '36'])})",
        f"{rng.word(['$(', '{{', '<', '[', '$'])} || upper({dict_word()}) || {rng.word(')}>]')}",
    )
    identifier = rng.either(
        f"{dict_word()} || initcap({dict_word()}) || initcap({dict_word()}) || {rng.text(digits, 1, 2)}",
        f"{dict_word()} || initcap({dict_word()}) || initcap({word()}) || initcap({dict_word()})",
        f"concat_ws('/', {word()}, {dict_word()}, {rng.text(digits, 1, 4)}, {word()})",
        rng.text(ascii_lowercase, 8, 20),
    )
    number = rng.text(digits, 12, 20)
    uuid = f"concat_ws('-', {', '.join(rng.text(_HEX, size) for size in (8, 4, 4, 4, 12))})"
    secret_prefix = assignment(words.SECRET_NAMES)
    benign_prefix = assignment(words.HARMLESS_NAMES)
    benign_mention = f"{filler()} || {rng.word(words.HARMLESS_NAMES)} || ' '"
    generic_prefix = rng.either(filler(), filler(), benign_mention, benign_prefix, "''")
    suffix = rng.either(filler(), f"'\"' || {filler()}", "''")
    url_prefix = f"{filler()} || 'db://' || {word()} || ':'"
    url_suffix = f"'@' || {word()} || '.invalid/'"
    return [
        (True, access_key, generic_prefix, suffix),
        (True, issued_credential, generic_prefix, suffix),
        (True, rng.either(access_key, issued_credential), secret_prefix, suffix),
        (True, random_value, secret_prefix, suffix),
        (True, random_value, secret_prefix, suffix),
        (
            True,
            random_value,
            rng.either(secret_prefix, "'Authorization: Bearer '"),
            suffix,
        ),
        (True, password, secret_prefix, suffix),
        (True, password, url_prefix, url_suffix),
        (
            False,
            placeholder,
            secret_prefix,
            rng.either(suffix, rng.word(words.PLACEHOLDER_WORDS)),
        ),
        (False, placeholder, url_prefix, url_suffix),
        (False, random_value, rng.either(benign_prefix, benign_mention), suffix),
        (False, rng.either(hex_text, uuid), generic_prefix, suffix),
        (False, number, generic_prefix, suffix),
        (False, identifier, generic_prefix, suffix),
        (False, identifier, secret_prefix, suffix),
    ]


def generate_example_findings(spark: SparkSession, n_rows: int = 6_000) -> DataFrame:
    """Generate deterministic labelled findings in the schema expected by ``Forest.fit``.

    Secrets are issued keys, random values assigned to secret-like names, and passwords. False
    positives are placeholders, checksums, ids, numbers and identifiers. Both classes can have any
    path, but secrets are biased towards settings paths and false positives towards sample paths.
    """
    rng = _RandomExpressions()
    templates = _finding_templates(rng)
    when_clauses = (
        f"WHEN {index} THEN named_struct('value', {value}, 'before', {before}, 'after', {after}, "
        f"'is_secret', {label})"
        for index, (label, value, before, after) in enumerate(templates)
    )
    any_path = rng.word([*words.SETTINGS_PATHS, *words.SAMPLE_PATHS])
    label_path = f"if(is_secret, {rng.word(words.SETTINGS_PATHS)}, {rng.word(words.SAMPLE_PATHS)})"
    path = rng.either(label_path, any_path, "'src'", "'pages'", "''", "''")
    return (
        spark.range(n_rows, numPartitions=4)
        .selectExpr(
            "id",
            f"inline(array(CASE id % {len(templates)} {' '.join(when_clauses)} END))",
        )
        .selectExpr("value", "before", "after", f"{path} AS path", "is_secret")
    )
