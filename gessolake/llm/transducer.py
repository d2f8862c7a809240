"""Streaming byte-pair encoding (BPE) and incremental decoding.

Merges are applied in rank order, so later bytes in a word can change earlier tokens. Such changes
propagate only through a chain of merges of increasing rank, and the longest chain is determined by
the merge list (Berglund and van der Merwe, 2023). Tokens beyond that lookahead are final, so a word
of any length can be encoded with a fixed-size buffer.
"""

import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, repeat

NO_MERGE = 1 << 30
DECODE_STEP = 4096


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of lookahead symbols that guarantees a token is final.

    If it is undecided whether ``a`` merges with the next token, the token starting at ``a`` is
    undecided too. That token has ``a`` as a prefix, so the dependency propagates to the left side
    of every later merge whose right side starts with ``a``.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    lookahead_by_prefix: dict[str, int] = {}
    for rank, (left, right) in reversed(list(enumerate(merges))):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(f"merge {rank} uses a token that a later merge makes")
        lookahead = len(left) + lookahead_by_prefix.get(left, 0)
        for end in range(1, len(right) + 1):
            lookahead_by_prefix[right[:end]] = max(
                lookahead_by_prefix.get(right[:end], 0), lookahead
            )
    return max(lookahead_by_prefix.values(), default=1)


def byte_symbols() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class Transducer:
    """Streaming encoder from a word's bytes to token ids, merging up to ``window`` bytes at once."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        word_suffix: str,
    ):
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(map(len, ids))
        self.ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.products = [ids[left + right] for left, right in merges]
        self.inner = [ids[symbol] for symbol in byte_symbols()]
        self.final = [ids[symbol + word_suffix] for symbol in byte_symbols()]
        self.widths = {token_id: len(token) for token, token_id in ids.items()}

    def encode(self, word: Iterable[int]) -> Iterator[int]:
        """Yield each token id once it is final, flushing the buffer at the end of the word."""
        stream = iter(word)
        buffer = bytes(islice(stream, self.window + 1))
        while len(buffer) > self.window:
            consumed = 0
            for token in self._merge([self.inner[byte] for byte in buffer[:-1]]):
                if consumed + self.widths[token] > self.window - self.lookahead:
                    break
                consumed += self.widths[token]
                yield token
            buffer = buffer[consumed:] + bytes(islice(stream, consumed))
        if buffer:
            yield from self._merge(
                [*map(self.inner.__getitem__, buffer[:-1]), self.final[buffer[-1]]]
            )

    def _merge(self, tokens: list[int]) -> list[int]:
        get_rank = self.ranks.get
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(NO_MERGE)), NO_MERGE]
        while (best_rank := min(ranks)) != NO_MERGE:
            pos = ranks.index(best_rank)
            del tokens[pos + 1], ranks[pos]
            tokens[pos] = merged_token = self.products[best_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged_token), NO_MERGE)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged_token, tokens[pos + 1]), NO_MERGE)
        return tokens


def decode_stream(
    ids: Iterable[int],
    token_bytes: Mapping[int, bytes],
    separator: bytes,
    batch_size: int = DECODE_STEP,
) -> Iterator[str]:
    """Decode ids to text in batches of ``batch_size``, skipping unknown ids.

    The only state between batches is whether a token has been emitted, plus up to three bytes of an
    incomplete UTF-8 character. Invalid byte sequences are replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    tokens = filter(None, map(token_bytes.get, ids))
    prefix = b""
    while batch := list(islice(tokens, batch_size)):
        yield decoder.decode(prefix + separator.join(batch))
        prefix = separator
    yield decoder.decode(b"", final=True)
