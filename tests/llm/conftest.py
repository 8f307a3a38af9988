"""Tables of documents for the corpus operators: built rows and the given odd table."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int32())])


def made_up_texts() -> list[str | None]:
    """Texts invented for the tests: notices, personal data, copies, odd white space and long runs."""
    pick = random.Random(7)
    vocabulary = ["mit", "the", "license", "under", "Apache", "version", "2", "cc", "by", "nc", "größe", "数据", "été", "a-b", "x|y", "#tag", "42"]
    words = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage = " ".join(f"w{i}" for i in range(60))
    base = [f"t{pick.randrange(10_000)}" for _ in range(120)]
    near = [*base[:60], "changed", *base[61:]]
    far = [w if i % 4 else "other" for i, w in enumerate(base)]
    return [
        None, "", " \n\t ", "one", "one", "two words", "Two words two words", "\x0b\x0cvertical\x1dtab\x85next line",
        "Under the MIT License. Also UNDER-the mit  license; Apache License, Version 2.0; CC BY-NC, cc by nc",
        "released under the mit licence, apache licence version 2 and the GNU General Publik License",
        "mail a.b+c@example.org+x@site.co.uk, @none.org, ip 10.0.0.255 999.1.1.1 1.2.3.4.5.6.7.8, card 4111 1111-1111 1111, call +1 (212) 555-0100",
        "Call +49 30 1234567. Later the number 49 30 1234567 was given again, and 49 30 1234567.", "0" * 5000 + ".1.2.3", "7" * 3000,
        passage + " tail one", "head " + passage + " " + passage, "lead " + passage.replace("w30", "x30"), " ".join(base), " ".join(near), " ".join(near).upper(), " ".join(far),
        "a" * 450, "b" + "a" * 199, "ab" * 300, "é" * 150 + "z", "x" + "é" * 150, "line\nline\nother\n\nline\n" * 20, "<|endoftext|> text <| and |> <|endoftext|>",
        words(40), words(400), words(30_000), *[words(pick.randrange(1, 90)) for _ in range(40)],
    ]


def write_documents(folder, texts, ids=None) -> str:
    ids = ids or list(range(100, 100 + len(texts)))
    columns = [ids, texts, [("en", "de", None)[i % 3] for i in range(len(texts))], ["made-up"] * len(texts), [len(t or "") for t in texts]]
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA), os.path.join(folder, "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="package")
def built(tmp_path_factory):
    """Folder with a table of the made-up texts."""
    return write_documents(tmp_path_factory.mktemp("built"), made_up_texts())


@pytest.fixture(scope="package")
def nothing(tmp_path_factory):
    """Folder with an empty table of documents."""
    return write_documents(tmp_path_factory.mktemp("nothing"), [])


@pytest.fixture(scope="package", params=["built", "odd", "small"])
def tables(request):
    """Folders whose documents hold every kind of odd row, and plain ones."""
    if request.param == "built":
        return request.getfixturevalue("built")
    path = os.path.join(os.environ["TEST_DATA_DIR"], {"odd": "odd", "small": "sf0.001"}[request.param])
    if not os.path.isdir(path):
        pytest.skip(f"no {path}")
    return path


def texts_of(tables_dir: str) -> list[tuple[int | None, str]]:
    table = pq.read_table(os.path.join(tables_dir, "documents.parquet"), columns=["doc_id", "text"])
    return [(i, t or "") for i, t in zip(table["doc_id"].to_pylist(), table["text"].to_pylist())]
