"""Pure-Python reference pseudonymisation of emails, IPv4 addresses, NANP phones and card numbers."""

from __future__ import annotations

import hashlib
import re
import string

import xxhash

_ALPHABETS = [string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"]
_ALPHABETS += map(str.upper, _ALPHABETS[1:])
_PII_PATTERN = re.compile(
    r"(?P<local>[^\W_][\w.]*)@(?P<domain>(?:[\w-]+\.)+[a-zA-Z]+)|(?P<host>\b\d+\.\d+\.\d+\.\d+\b)"
    r"|(?<=\+1 )(?P<phone>\(\d{3}\) \d{3}-\d{4})|(?P<card>\b\d{16}\b)"
)


def feistel_permute(
    digits: list[int], radices: list[int], tweak: str, key: str
) -> list[int]:
    """Apply ten Feistel rounds, each shifting the even- or odd-indexed digits by a hash of the rest."""
    digits = list(digits)
    key = hashlib.sha256(key.encode()).hexdigest()
    for round_no in range(10):
        hash_inputs = [
            key,
            tweak,
            round_no,
            *radices,
            *digits[1 - round_no % 2 :: 2],
            key,
        ]
        digest = hashlib.sha256(" ".join(map(str, hash_inputs)).encode()).hexdigest()
        seed = xxhash.xxh64_intdigest(digest.encode(), 42)
        for i in range(round_no % 2, len(digits), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(i.to_bytes(4, "little"), seed), signed=True
            )
            digits[i] = (digits[i] + shift) % radices[i]
    return digits


def pseudonymise_text(text: str, key: str) -> str:
    """Replace emails, IPv4 addresses, North American phone numbers and card numbers with pseudonyms."""

    def permute_values(values: list, domains: list, tweak: str) -> list:
        indices = [domain.index(value) for value, domain in zip(values, domains)]
        indices = feistel_permute(indices, list(map(len, domains)), tweak, key)
        return [domain[index] for index, domain in zip(indices, domains)]

    def permute_chars(value: str, tweak: str) -> str:
        supported_chars = "".join(_ALPHABETS) + string.punctuation
        chars = [
            char if char in supported_chars else chr(97 + ord(char) % 26)
            for char in value
        ]
        domains = [
            next((alphabet for alphabet in _ALPHABETS if char in alphabet), char)
            for char in chars
        ]
        return "".join(permute_values(chars, domains, tweak))

    def append_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return payload + str(-sum(sum(divmod(number, 10)) for number in weighted) % 10)

    def replace_match(match: re.Match) -> str:
        if match["local"]:
            return f"{permute_chars(match['local'], match['domain'].lower())}@{match['domain']}"
        if match["host"]:
            octets = list(map(int, match[0].split(".")))
            ranges_by_length = range(10), range(10, 100), range(100, 256)
            domains = [ranges_by_length[len(str(octet)) - 1] for octet in octets]
            return ".".join(map(str, permute_values(octets, domains, "ipv4")))
        if match["phone"]:
            digits = permute_chars(re.sub(r"\D", "", match[0]), "phone")
            return re.sub(r"\d", "{}", match[0]).format(*digits)
        card = match[0]
        is_valid = append_luhn_digit(card[:-1]) == card
        return (
            append_luhn_digit(card[0] + permute_chars(card[1:-1], card[0]))
            if is_valid
            else card
        )

    return _PII_PATTERN.sub(replace_match, text)
