import ipaddress
import re

import pytest

from tests.llm.corpus import assert_columns_preserved, documents, random_text
from tests.support import physical_plan, rows
from trustmart.llm.pii import assign_surrogates, replace_with_surrogates
from trustmart.llm.pii_lexicon import GIVEN_NAMES
from trustmart.session import create_small_df

# All names, addresses, numbers and credentials below are synthetic test data.
TEXTS = {
    1: "Write to Jo.Roe@mail.example.com or jo.roe@mail.example.com.",
    2: "Call +1 (202) 555-0143, that is 202-555-0143 10.0.21.255 or +44 20 7946 0958!",
    3: "Cards 4111 1111 1111 1111 and 4111111111111111, number 078-05-1120",
    4: 'TOKEN = "0123456789ABCDEF0123" and password: hunter2222',
    5: "Mary Smith met Dr. Okafor and John Smith. Later Smith thanked Mary.",
    6: "Анна Иванова и Сергей Иванов, почта иван@пример.рф",
    7: "Version 2.0. of 1.2.3.4.5, in 2024-01-15 at 12345 Main Street; the token: something. Mary went.",
    8: None,
    9: "",
    10: f"{random_text(1, 100_000)} {'a' * 100_000} {'1.' * 50_000} jo.roe@mail.example.com",
    11: "Ask the Herr Prof about 3.1415926535897932.",
    12: "Pay GB82 WEST 1234 5698 7654 32 NOW, that is GB82WEST12345698765432, or DE89370400440532013000.",
    13: "Hosts 2001:db8::8a2e:370:7334, 2A02:DB8:0:1:2:3:4:FF and fe80::1ff; 00:00:5e:00:53:af is 00-00-5E-00-53-AF.",
    14: "My name is Ngozi Adeyemi, so call me Ngozi. Меня зовут Тимур.",
    15: "At 12:30:45, std::map gave AB12CDEF0246813579AB for DE89 and 2024:12:31; my name is on it.",
    None: "jo.roe@mail.example.com",
}
PII_LEAK_PATTERN = (
    "(?i)roe@|555-0143|10.0.21|7946|1111|078-05|456789|hunter|smith|okafor|иван[о@]"
)
PII_LEAK_PATTERN += "|west|7654|370400|db8|::1ff|00.5e|ngozi|adeyemi|тимур"


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.fixture(scope="module")
def result(spark):
    records = [(*row, "old") for row in [*TEXTS.items(), (1, TEXTS[1])]]
    return replace_with_surrogates(
        documents(spark, records, "surrogates string"), key="test"
    ).toArrow()


@pytest.fixture(scope="module")
def new(result):
    return {
        row["doc_id"]: [mention["surrogate"] for mention in row["surrogates"]]
        for row in result.to_pylist()
    }


def test_replaces_all_pii_mentions_and_preserves_other_text(result):
    kinds = {
        row["doc_id"]: [mention["kind"] for mention in row["surrogates"]]
        for row in result.to_pylist()
    }
    assert [kinds[doc_id] for doc_id in (2, 3, 4)] == [
        ["phone", "phone", "ip_address", "phone"],
        ["card", "card", "ssn"],
        ["secret", "secret"],
    ]
    assert (
        kinds[12] + kinds[13]
        == ["iban"] * 3 + ["ipv6_address"] * 3 + ["mac_address"] * 2
    )
    counts = [count for _, count in rows(result, "doc_id", "n_replaced")]
    assert counts == [2, 2, 4, 3, 2, 7, 5, 0, 0, 0, 1, 0, 3, 5, 4, 0, 1]
    for doc_id, text, count in rows(result, "doc_id", "text", "n_replaced"):
        assert (text == TEXTS[doc_id]) == (count == 0)
        assert "given_name" in kinds[doc_id] or shape(text or "") == shape(
            TEXTS[doc_id] or ""
        )
        assert not re.search(PII_LEAK_PATTERN, text or "")
    assert_columns_preserved(result)


def test_entity_variants_map_to_same_surrogate(new):
    assert {new[1][0].lower(), new[1][1], *new[10], *new[None]} == {new[1][1]}
    assert re.sub(r"\D", "", new[2][0]) == "1" + new[2][1].replace("-", "") and new[2][
        3
    ].startswith("+44 ")
    assert new[3][0].replace(" ", "") == new[3][1]
    assert (
        new[12][0].replace(" ", "") == new[12][1]
        and new[13][3].upper().replace(":", "-") == new[13][4]
    )
    assert new[14][0] == new[14][2]
    mary, smith, okafor, _, second_smith, standalone_smith, standalone_mary = new[5]
    assert (
        smith == second_smith == standalone_smith != okafor
        and mary == standalone_mary != "Mary"
    )


def test_surrogates_preserve_gender_script_and_validity(new):
    assert (
        new[5][0] in GIVEN_NAMES["Latin", "female"]
        and new[5][3] in GIVEN_NAMES["Latin", "male"]
    )
    assert (
        new[6][0] in GIVEN_NAMES["Cyrillic", "female"]
        and new[6][2] in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ова", new[6][1]) and new[6][1] == new[6][3] + "а"
    assert re.fullmatch(r"[а-я]{4}@[а-я]{6}\.рф", new[6][4])
    assert all(int(octet) < 256 for octet in new[2][2].split("."))
    luhn_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(new[3][1]))
    )
    assert new[3][1][0] == "4" and sum(map(int, luhn_digits)) % 10 == 0


def test_iban_and_network_address_surrogates_are_valid(new):
    for iban, country in zip(new[12][1:], ("GB", "DE"), strict=True):
        iban_digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        assert (
            iban.startswith(country)
            and int(iban_digits) % 97 == 1
            and "02" <= iban[2:4] <= "98"
        )
    assert [
        ipaddress.IPv6Address(address).is_link_local for address in new[13][:3]
    ] == [False, False, True]
    assert re.fullmatch("[0-9a-f]{2}(:[0-9a-f]{2}){5}", new[13][3])


def test_surrogates_are_unique_when_value_space_is_exhausted(spark):
    values = [f"{number:02d}" for number in range(70)]
    entities_df = create_small_df(
        spark, [("ssn", entity) for entity in values * 2], "kind string, entity string"
    )
    originals, surrogates = zip(
        *rows(assign_surrogates(entities_df, "test"), "entity", "surrogate"),
        strict=True,
    )
    assert list(originals) == values and len(set(surrogates) - set(values)) == 70
    assert {len(surrogate) for surrogate in surrogates} >= {2, 4}


def test_surrogates_are_deterministic_per_key_and_use_no_python_udfs(spark, new):
    same_key_df, other_key_df = (
        replace_with_surrogates(documents(spark, [(1, TEXTS[None])]), key)
        for key in ("test", "other")
    )
    assert rows(same_key_df, "text") == [tuple(new[None])] != rows(other_key_df, "text")
    assert "Python" not in physical_plan(other_key_df)


def test_empty_input_returns_empty_result(spark):
    assert replace_with_surrogates(documents(spark, []), "test").isEmpty()
