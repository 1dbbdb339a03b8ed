"""Synthetic training data for the secret tagger, for corpora without labelled secrets.

Random strings in common key and password formats are inserted into typical contexts, as are
non-secret values. None of them is a real credential.
"""

import base64
import random
import string
import uuid
from collections.abc import Sequence

Example = tuple[str, list[tuple[int, int]]]

# Common names of secret and non-secret settings.
SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token auth credential api_key access_key "
    "private_key client_secret secret_key session_key signing_key db_password auth_token"
).split()
NON_SECRET_NAMES = (
    "name user host port path url version id date timeout level region email title type mode "
    "sort_key max_tokens request_id encoding language"
).split()
# Templates for generic settings, and for contexts that only contain secrets.
SETTING_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}: {value}",
    "{name} => '{value}',",
    '"{name}": "{value}",',
    "export {name}='{value}'",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    'set("{name}", "{value}")',
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@{word}.example.com/{word}",
    "https://{word}:{value}@example.org",
    "my password is {value}",
)
# Templates for identifiers in code, tables and prose.
NON_SECRET_TEMPLATES = (
    "{value}",
    "{value}.",
    "({value})",
    "'{value}',",
    '"{value}": {word},',
    "{value} = {word}",
    "{word} = {value}",
    "{word} = '{value}'",
    "{word}: {value}",
    "{word}.{value}({word})",
    "{word} {value}({word}):",
    '{word}("{value}", {word})',
    "# {word} {value}",
    "| {value} | {word} |",
    "{word} is {value}",
    "https://example.org/{word}/{value}",
)
# Names of variables that hold secrets, and templates for code that references them.
VARIABLE_NAMES = "key auth pwd credential private_key passphrase".split()
CODE_TEMPLATES = (
    "{word}({name}, {value})",
    "{word}[{name}] = {value}({word})",
    "if {name} in {value}:",
    "{name} {word} {value}",
)
# Documented API key prefixes of well-known services.
KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "npm_",
    "hf_",
    "AIza",
)
NON_SECRET_WORDS = (
    "main local true false none default admin server test value string output".split()
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_VALUE_PLACEHOLDER = "\0"


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate texts totalling `count` lines, each paired with the spans of its secrets.

    In some texts the values stand alone, as in code; in others they are embedded in `lines`.
    """
    chance = random.Random(seed)
    examples = []
    for _ in range(count):
        if not examples or chance.random() < 0.2:
            examples.append(("", []))
            prose_rate = chance.choice([0, 0, 0.5, 1])
        is_secret = chance.random() < 0.3
        template, value = (
            _random_secret(chance) if is_secret else _random_non_secret(chance)
        )
        prefix, suffix = template.split(_VALUE_PLACEHOLDER)
        if chance.random() < prose_rate:
            context = (
                chance.choice(lines).split()
                if lines
                else chance.sample(NON_SECRET_WORDS, 6)
            )
            split_at = chance.randint(0, len(context))
            prefix = " ".join([*context[:split_at][-8:], prefix])
            suffix = " ".join([suffix, *context[split_at:][:8]])
        text, spans = examples.pop()
        text += f"\n{prefix}" if text else prefix
        new_spans = [(len(text), len(text) + len(value))] if is_secret else []
        examples.append((text + value + suffix, spans + new_spans))
    return examples


def _random_secret(chance: random.Random) -> tuple[str, str]:
    """Return a template and a secret. Keys may stand alone; passwords need identifying context."""
    secret_template = chance.choice(SECRET_TEMPLATES).format(
        word=chance.choice(NON_SECRET_WORDS), value=_VALUE_PLACEHOLDER
    )
    template = (
        secret_template
        if chance.random() < 0.25
        else _random_setting(chance, SECRET_NAMES)
    )
    if chance.random() < 0.35:
        return template, _random_password(chance)
    return chance.choice([template, _VALUE_PLACEHOLDER]), _random_key(chance)


def _random_non_secret(chance: random.Random) -> tuple[str, str]:
    word, other_word = chance.sample(NON_SECRET_WORDS, 2)
    if chance.random() < 0.2:
        return _random_secret_reference(chance)
    if chance.random() < 0.1:
        dummy_values = [
            "None",
            "null",
            f"${{{word.upper()}}}",
            f"<{word}>",
            "********",
            f"{word}()",
        ]
        return _random_setting(chance, SECRET_NAMES), chance.choice(dummy_values)
    if chance.random() < 0.1:
        template = f"the {chance.choice(SECRET_NAMES)} is {_VALUE_PLACEHOLDER}"
        return template, chance.choice([word, _word(chance)])
    if chance.random() < 0.7:
        context_word = chance.choice([_word(chance), f"{word}_{_word(chance)}"])
        context_word = chance.choice([context_word, context_word, context_word.upper()])
        template = chance.choice(NON_SECRET_TEMPLATES).format(
            word=context_word, value=_VALUE_PLACEHOLDER
        )
        template = chance.choice(
            [template, template, _random_setting(chance, [context_word])]
        )
        return template, chance.choice(
            [*[_random_identifier, _random_notation] * 2, _random_password]
        )(chance)
    octets = [str(chance.randrange(256)) for _ in range(4)]
    values = [
        word,
        f"{word}_{other_word}",
        f"get{word.title()}{other_word.title()}",
        f"{word}{octets[0]}",
        _random_string(chance, string.digits, 1, 19),
        ".".join(octets[: chance.randint(2, 4)]),
        f"20{chance.randint(10, 29)}-{chance.randint(10, 12)}-{chance.randint(10, 28)}T10:30:00Z",
        f"/{word}/{other_word}/{octets[0]}.txt",
        f"https://{word}.example.com/{other_word}?page={octets[0]}",
        f"{word}.{octets[0]}@{other_word}{octets[1]}.example.com",
        str(uuid.UUID(int=chance.getrandbits(128))),
    ]
    return chance.choice(
        [_random_setting(chance, NON_SECRET_NAMES), _VALUE_PLACEHOLDER]
    ), chance.choice(values)


def _random_secret_reference(chance: random.Random) -> tuple[str, str]:
    """Return a template that mentions a secret, and a non-secret variable or type name."""
    words = [_word(chance) for _ in range(chance.randint(2, 3))]
    type_name = "".join(map(str.title, words))
    value = chance.choice(
        [words[0], ".".join(words), "_".join(words), type_name, type_name]
    )
    if chance.random() < 0.4:
        return _random_setting(chance, VARIABLE_NAMES), value
    name = chance.choice([*SECRET_NAMES, *VARIABLE_NAMES])
    return (
        chance.choice(CODE_TEMPLATES).format(
            name=name, word=_word(chance), value=_VALUE_PLACEHOLDER
        ),
        value,
    )


def _word(chance: random.Random) -> str:
    return _random_string(chance, string.ascii_lowercase, 3, 9)


def _random_identifier(chance: random.Random) -> str:
    """Join random words, acronyms and numbers into an identifier or product name."""

    def random_part() -> str:
        word = _word(chance)
        acronym = _random_string(chance, string.ascii_uppercase, 1, 4)
        number = _random_string(chance, string.digits, 1, 4)
        return chance.choice(
            [word, word.title(), word.title(), word.upper(), acronym, number]
        )

    separator = chance.choice(["", "", "_", "-", ".", "/"])
    remaining_parts = (
        chance.choice([separator, separator, ""]) + random_part()
        for _ in range(chance.randint(1, 6))
    )
    return random_part() + "".join(remaining_parts)


def _random_notation(chance: random.Random) -> str:
    """Return a random hex literal, address, escape sequence, table border, alphabet or pattern."""
    groups = [
        _random_string(chance, "0123456789abcdef", 2, 4)
        for _ in range(chance.randint(3, 8))
    ]
    border = chance.choice("--=") * chance.randint(1, 4)
    ranges = chance.sample(["a-z", "A-Z", "0-9", "a-f", "A-F", "_"], 3)
    alphabets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "abcdef",
        "ABCDEF",
    ]
    formats = [
        "0x" + chance.choice([str.lower, str.upper])("".join(groups[:4])),
        chance.choice([str.lower, str.upper])(chance.choice(":-").join(groups)),
        "".join(f"\\x{group[:2]}" for group in groups),
        chance.choice(["0x", "0x", "0o", "0b", "#"])
        + _random_string(chance, "00000001248f", 4, 8),
        chance.choice("++|").join(border * len(group) for group in ["", *groups, ""]),
        "".join(_word(chance).title() for _ in groups),
        "".join(chance.sample(alphabets, 3)),
        f"[{''.join(ranges)}]+",
        _random_string(chance, string.punctuation + "dswYmHMS", 4, 14),
    ]
    return chance.choice(formats)


def _random_setting(chance: random.Random, names: Sequence[str]) -> str:
    name = chance.choice(names)
    name = chance.choice([name, name.upper(), name.title().replace("_", "")])
    return chance.choice(SETTING_TEMPLATES).format(name=name, value=_VALUE_PLACEHOLDER)


def _random_key(chance: random.Random) -> str:
    body = _random_string(chance, _ALPHANUMERIC, 20, 48)
    formats = [
        body,
        chance.choice(KEY_PREFIXES) + body,
        chance.choice(KEY_PREFIXES) + body,
        base64.b64encode(chance.randbytes(chance.randint(20, 40))).decode(),
        base64.urlsafe_b64encode(chance.randbytes(30)).decode(),
        "eyJ{}.eyJ{}.{}".format(
            *(_random_string(chance, _ALPHANUMERIC, 30, 50) for _ in range(3))
        ),
        "ASIA" + _random_string(chance, string.ascii_uppercase + "234567", 16, 16),
    ]
    return chance.choice(formats)


def _random_password(chance: random.Random) -> str:
    word = chance.choice([str.lower, str.title])(
        _random_string(chance, string.ascii_lowercase, 5, 9)
    )
    symbol = chance.choice("!#$%&*_-")
    formats = [
        word + _random_string(chance, string.digits, 1, 4),
        word
        + _random_string(chance, string.digits, 0, 4)
        + symbol
        + _random_string(chance, _ALPHANUMERIC, 1, 6),
        word[:2]
        + chance.choice(string.digits)
        + word[2:]
        + _random_string(chance, _ALPHANUMERIC, 1, 5),
        _random_string(chance, _ALPHANUMERIC, 8, 18),
        _random_string(chance, "0123456789abcdef", 12, 22),
    ]
    return chance.choice(formats)


def _random_string(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))
