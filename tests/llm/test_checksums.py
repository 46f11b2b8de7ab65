import random

from tests.llm.samples import crc32c_by_bits
from tillwise.llm.checksums import crc32c


def test_matches_published_test_vectors():
    # The standard CRC-32C check value and the test vectors from RFC 3720, appendix B.4.
    expected = {
        b"123456789": 0xE3069283,
        bytes(32): 0x8A9136AA,
        b"\xff" * 32: 0x62A8AB43,
        bytes(range(32)): 0x46DD794E,
    }
    assert crc32c(list(expected)).tolist() == list(expected.values())


def test_variable_length_messages_match_reference_individually_and_batched():
    rng = random.Random(3)
    messages = [
        rng.randbytes(length)
        for length in [*range(70), 1023, 1024, 1025, 0, 16_384, 16_385, 4]
    ]
    expected = list(map(crc32c_by_bits, messages))
    assert crc32c(messages).tolist() == expected
    assert [crc32c([message]).item() for message in messages] == expected
    assert crc32c([]).tolist() == []
