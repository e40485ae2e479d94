"""Generate training data for the secret tagger. Real leaks are unlabelled, so synthetic ones are injected.

Each example is a text with randomly generated credentials in typical contexts, plus decoys: harmless
strings that resemble them (hard negatives). Nothing here is or was a real credential.
"""

import random
import string

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"
HEX = "0123456789abcdef"

# Publicly documented key formats. An (alphabet, n) pair expands to n random characters from that alphabet.
KEY_FORMATS = (
    ("AKIA", (string.ascii_uppercase + string.digits, 16)),
    ("ASIA", (string.ascii_uppercase + string.digits, 16)),
    ("AIza", (URL_SAFE, 35)),
    ("eyJ", (URL_SAFE, 17), ".eyJ", (URL_SAFE, 30), ".", (URL_SAFE, 43)),
    ("ghp_", (ALPHANUMERIC, 36)),
    ("gho_", (ALPHANUMERIC, 36)),
    ("glpat-", (URL_SAFE, 20)),
    ("hf_", (string.ascii_letters, 34)),
    ("sk-", (ALPHANUMERIC, 48)),
    ("sk_live_", (ALPHANUMERIC, 24)),
    ("xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (ALPHANUMERIC, 24)),
    ("xoxp-", (string.digits, 12), "-", (string.digits, 12), "-", (HEX, 32)),
    ((BASE64, 40),),
    ((BASE64, 64),),
    ((ALPHANUMERIC, 32),),
)
# Non-secret formats: UUID, timestamp, IP address, version, phone number, short commit hash and order number.
DECOY_FORMATS = (
    ((HEX, 8), "-", (HEX, 4), "-", (HEX, 4), "-", (HEX, 4), "-", (HEX, 12)),
    (
        "20",
        (string.digits, 2),
        "-0",
        (string.digits, 1),
        "-1",
        (string.digits, 1),
        "T12:",
        (string.digits, 2),
        ":00Z",
    ),
    (
        (string.digits, 3),
        ".",
        (string.digits, 2),
        ".",
        (string.digits, 3),
        ".",
        (string.digits, 2),
    ),
    (
        "v",
        (string.digits, 1),
        ".",
        (string.digits, 2),
        ".",
        (string.digits, 1),
        "-rc",
        (string.digits, 1),
    ),
    ("+1 (", (string.digits, 3), ") ", (string.digits, 3), "-", (string.digits, 4)),
    ((HEX, 8),),
    ((string.ascii_uppercase, 3), "-", (string.digits, 8)),
)
SECRET_NAMES = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "DB_PASS",
    "secret",
    "client_secret",
    "SECRET_KEY",
    "token",
    "access_token",
    "api_key",
    "API-Key",
    "apikey",
    "private_key",
    "credentials",
    "auth",
)
NON_SECRET_NAMES = (
    "id",
    "user",
    "host",
    "version",
    "commit",
    "build",
    "uuid",
    "name",
    "request_id",
    "LOG_LEVEL",
)
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}='{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "\nexport {name}={value}\n",
    "--{name} {value}",
    "the {name} is {value}",
    "my {name} was {value}.",
    "set the {name} to {value},",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "https://admin:{value}@host.example/",
)
BARE_TEMPLATES = (
    "{value}",
    "{value}.",
    "{value},",
    "({value})",
    '"{value}"',
    "\n{value}\n",
)


def inject_examples(
    text: str, rng: random.Random
) -> tuple[str, list[tuple[int, int]], list[int]]:
    """Insert random secrets and decoys between the words of `text`.

    Returns the new text, the secret spans and the decoy start positions. Positions are UTF-8 byte offsets.
    """
    words = text.split(" ")
    alpha_words = [word for word in rng.choices(words, k=20) if word.isalpha()] or [
        "required"
    ]
    output = b""
    spans = []
    decoy_starts = []
    cursor = 0
    for position in sorted(rng.choices(range(len(words) + 1), k=rng.randint(1, 6))):
        is_secret = rng.random() < 0.45
        prefix, value, suffix = (
            _generate_secret(rng, alpha_words)
            if is_secret
            else _generate_decoy(rng, alpha_words)
        )
        output += " ".join([*words[cursor:position], prefix]).encode()
        if is_secret:
            spans.append((len(output), len(output) + len(value.encode())))
        else:
            decoy_starts.append(len(output))
        output += f"{value}{suffix} ".encode()
        cursor = position
    return output.decode() + " ".join(words[cursor:]), spans, decoy_starts


def _generate_secret(rng: random.Random, words: list[str]) -> tuple[str, str, str]:
    """Generate a key, which is a secret in any context, or a password, which is identifiable only by its context."""
    if rng.random() < 0.5:
        templates = rng.choice(
            [BARE_TEMPLATES, ASSIGNMENT_TEMPLATES + SECRET_TEMPLATES]
        )
        return _render_template(
            rng,
            templates,
            SECRET_NAMES,
            _generate_from_format(rng, rng.choice(KEY_FORMATS)),
        )
    passwords = (
        _generate_from_format(rng, [(ALPHANUMERIC, rng.randint(8, 28))]),
        _generate_from_format(
            rng, [(string.ascii_lowercase + string.digits, rng.randint(10, 32))]
        ),
        _generate_from_format(rng, [(BASE64, rng.randint(14, 42)), "=="]),
        _generate_from_format(
            rng,
            [
                rng.choice(words).capitalize(),
                (string.digits, rng.randint(2, 4)),
                rng.choice(words),
            ],
        ),
    )
    return _render_template(
        rng,
        ASSIGNMENT_TEMPLATES + SECRET_TEMPLATES,
        SECRET_NAMES,
        rng.choice(passwords),
    )


def _generate_decoy(rng: random.Random, words: list[str]) -> tuple[str, str, str]:
    """Generate a hard negative: a secret name with a placeholder value, or a non-secret identifier."""
    a, b, c = rng.choices(words, k=3)
    if rng.random() < 0.35:
        placeholders = (
            a,
            a,
            a.capitalize(),
            f"${{{a.upper()}}}",
            f"<{a}>",
            "********",
            "null",
            f"{a}.{b}()",
        )
        return _render_template(
            rng, ASSIGNMENT_TEMPLATES, SECRET_NAMES, rng.choice(placeholders)
        )
    identifiers = (
        f"{a}.{rng.randint(1, 99)}@{b}{rng.randint(1, 9)}.{c}.com",
        f"{a.capitalize()}.{rng.randint(1, 99)}@{b}.com",
        f"https://www.{a}.com/{b}/{rng.randint(2000, 2030)}/{c.capitalize()}-{a}.html",
        f"{a}{b.capitalize()}{c.capitalize()}",
        f"{a}_{b}_{c}".upper(),
        f"{a}_{b}{rng.randint(1, 64)}",
    )
    value = rng.choice(
        [rng.choice(identifiers), _generate_from_format(rng, rng.choice(DECOY_FORMATS))]
    )
    return _render_template(
        rng, rng.choice([BARE_TEMPLATES, ASSIGNMENT_TEMPLATES]), NON_SECRET_NAMES, value
    )


def _generate_from_format(rng: random.Random, parts) -> str:
    return "".join(
        part if isinstance(part, str) else "".join(rng.choices(part[0], k=part[1]))
        for part in parts
    )


def _render_template(
    rng: random.Random, templates: tuple[str, ...], names: tuple[str, ...], value: str
) -> tuple[str, str, str]:
    prefix, suffix = (
        rng.choice(templates).replace("{name}", rng.choice(names)).split("{value}")
    )
    return prefix, value, suffix
