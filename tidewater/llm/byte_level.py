"""Characters that stand for bytes in the vocabularies of byte-level tokenizers."""


def byte_values() -> dict[str, int]:
    """The byte of each character: printable ones stand for themselves, all other bytes in order for those from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
