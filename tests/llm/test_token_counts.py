import numpy as np
import pytest

from haulstats.llm.token_counts import count_tokens

EOS_TOKEN_ID = 258


def collect_scan_rows(spark, folder, **options):
    rows = count_tokens(spark, str(folder), EOS_TOKEN_ID, **options).collect()
    return sorted((row.file.rpartition("/")[2], *row[1:]) for row in rows)


def reference_scan_rows(file_name, tokens):
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 64), (">u2", 10**6)]
)
def test_finds_document_boundaries_regardless_of_block_size(
    spark, tmp_path, dtype, block_tokens
):
    # When adjacent, 513 and 1 contain the EOS token's byte pattern across their boundary.
    files = {
        "mixed": np.random.default_rng(1)
        .choice([513, 1, 9, EOS_TOKEN_ID], 700, p=[0.3, 0.3, 0.3, 0.1])
        .tolist(),
        "long": [5] * 500 + [EOS_TOKEN_ID] + [6] * 300 + [EOS_TOKEN_ID],
        "blank": [EOS_TOKEN_ID] * 20,
        "endless": [7] * 130,
        "empty": [],
    }
    folder = tmp_path / "token files 100%"
    folder.mkdir()
    for name, tokens in files.items():
        np.array(tokens, dtype).tofile(folder / name)
    expected = sorted(
        document
        for name, tokens in files.items()
        for document in reference_scan_rows(name, tokens)
    )
    assert (
        collect_scan_rows(spark, folder, dtype=dtype, block_tokens=block_tokens)
        == expected
    )


def test_file_truncated_mid_token_ends_with_unterminated_document(spark, tmp_path):
    (tmp_path / "cut").write_bytes(
        np.array([4, EOS_TOKEN_ID], "<u2").tobytes() + b"\x02"
    )
    assert collect_scan_rows(spark, tmp_path, block_tokens=2) == [
        ("cut", 0, 0, 1, True),
        ("cut", 1, 2, 0, False),
    ]


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert collect_scan_rows(spark, tmp_path) == []


def test_rejects_eos_token_id_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="no id of the type"):
        count_tokens(spark, str(tmp_path), 70_000)
