"""Random CSV and JSON generators for tests. Much of the synthetic output is intentionally malformed."""

import json
import random

_CSV_TOKENS = [
    "a",
    "é",
    ",",
    ",",
    '"',
    '"',
    '""',
    ',"',
    '",',
    '5"',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\ufeff",
    "\\",
    " ",
]
_JSON_TOKENS = [
    *"[]{},:\"\\ \t\n\f0-.eE'",
    "true",
    "\\u12",
    "[]",
    "{}",
    '"k":',
    "\ufeff",
]


def random_csv_text(rng: random.Random) -> str:
    return "".join(rng.choices(_CSV_TOKENS, k=rng.choice([1, 3, 10, 60, 200])))


def random_json_value(rng: random.Random, depth: int = 3) -> object:
    text = "".join(rng.choices('ab,:[]{}"\\\n é', k=rng.randint(0, 6)))
    children = [
        random_json_value(rng, depth - 1)
        for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    leaf = rng.choice([text, text, None, True, False, 0, -12, 1.5e-30])
    return rng.choice(
        [leaf, children, {f"{text}{i}": child for i, child in enumerate(children)}]
    )


def corrupt_json(rng: random.Random, text: str) -> str:
    """Apply one random insertion, replacement, deletion or truncation. The result may still be valid JSON."""
    offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=8)])
    token = rng.choice(_JSON_TOKENS)
    return text[:offset] + rng.choice(
        [token + text[offset:], token + text[offset + 1 :], text[offset + 1 :], " "]
    )


def random_geo_text(rng: random.Random) -> str:
    def random_element() -> object:
        keys = {
            name: rng.choice([1, 2, "2", "x", None])
            for name in ("province_id", "regency_no")
        }
        entry = {
            "extra": random_json_value(rng),
            **keys,
            "latitude": rng.randrange(900) / 8,
        }
        return rng.choice([entry, entry, entry, random_json_value(rng)])

    text = json.dumps(
        [random_element() for _ in range(rng.choice([0, 1, 4, 12]))],
        indent=rng.choice([None, 1]),
    )
    return corrupt_json(rng, text) if rng.random() < 0.4 else text
