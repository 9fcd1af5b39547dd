"""A real landing folder on disk, listed in batch and read as a stream."""

import json
import os
import tempfile
from lakezones.sources import files as landing_source


def _landing_folder():
    # Made-up landing files for the test.
    root = tempfile.mkdtemp(prefix="lakezones-landing-")
    os.makedirs(os.path.join(root, "2024-01-05", "sub"))
    with open(os.path.join(root, "2024-01-05", "transactions_1.csv"), "w") as f:
        f.write('transaction_id,user_id,payment_method\nt1,7,"Cash, ""x"""\nt2,,PayPal\n')
    with open(os.path.join(root, "2024-01-05", "social_posts_1.json"), "w") as f:
        json.dump([{"post_id": "p1", "hashtags": ["#Été"], "mentions": [7]}], f, ensure_ascii=False)
    with open(os.path.join(root, "2024-01-05", "sub", "server_logs_1.txt"), "w") as f:
        f.write("[2024-01-05 09:30:00] view user_id=7 response_time=0.2s\r\n")
    with open(os.path.join(root, "2024-01-05", "notes.md"), "w") as f:
        f.write("ignored")
    return root


def test_format_readers(spark):
    root = _landing_folder()
    day = os.path.join(root, "2024-01-05")
    csv = landing_source.scan_csv_records(spark, os.path.join(day, "transactions_1.csv")).collect()
    assert [r["payment_method"] for r in csv] == ['Cash, "x"', "PayPal"] and csv[1]["user_id"] is None
    posts = landing_source.scan_json_array(spark, os.path.join(day, "social_posts_1.json"),
                                           "post_id string, hashtags array<string>, mentions array<bigint>")
    assert posts.collect()[0]["mentions"] == [7]
    lines = landing_source.scan_text_lines(spark, os.path.join(day, "sub")).collect()
    assert lines[0]["line"].startswith("[2024-01-05 09:30:00]")
