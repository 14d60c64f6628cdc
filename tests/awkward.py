"""Generate a small random snapshot with many ties, boundary values and malformed records.

All data is synthetic, including the phone numbers and the malformed lines.
"""

import datetime
import random

from lessontrail.schema import EVENT_FIELDS, NUMERIC_FIELDS
from tests.support import MIDNIGHT, make_event, line, message, write_snapshot

_DAY = 86400
_LONG_MAX = 2**63 - 1
_SITE_TIMEZONE = datetime.timezone(datetime.timedelta(hours=8))

_UIDS = ["busy"] * 8 + [
    "",
    "7",
    "07",
    " 7",
    "a:b",
    "a",
    "x,y",
    "￮",
    "😀",
    "m1",
    "m2",
    "f1",
]
_FIELD_CHOICES = {
    "username": [
        "pupil",
        "",
        "null",
        'say "hi"',
        "a,b,,c",
        " back\\slash\\",
        "￮",
        "😀",
    ],
    "gender": ["F", "M", ""],
    "level": [1, 1, 1, 2, 10, -1],
    "is_vip": [0, 0, 0, 1, 1, 2],
    "os": ["ios", "ios", "Ios", "ios ", ""],
    "channel": ["direct", "direct", "store", "商店", ""],
    "net_config": ["WIFI", "4G", "wifi"],
    "ip": [
        *(
            f"10.0.{third}.{fourth}"
            for third in (0, 1, 255)
            for fourth in (0, 9, 10, 255)
        ),
        *(
            "10.1.0.0",
            "10.2.3.4",
            "010.000.001.009",
            "0.0.0.0",
            "255.255.255.255",
            "11.0.0.1",
        ),
        *("10.0.0.256", "10.0.0", "10.0.0.1 ", "10.0.0.0001", "::1", "１.2.3.4", ""),
    ],
    "phone": [
        "55512345678",
        "99955512345678",
        "5551234567855587654321",
        "555****5678",
        "555",
        "",
    ],
    "video_id": [
        "9",
        "10",
        "11",
        "12",
        "13",
        "14",
        "15",
        "16",
        "17",
        "18",
        "19",
        "20",
        "",
    ],
    "video_length": [0, 60, 60, 100, -5, 2**31 - 1],
    "version": ["1.1", "1.1", "1.10", "2.0", ""],
    "event_key": [
        *(["startVideo", "endVideo", "enterOrderPage"] * 4),
        *("completeOrder", "completeOrder", "openApp", "endVideo ", "b:openApp"),
    ],
}
_EVENT_GAP_SECONDS = [0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 59, 1799, 1800, 1801]
_EDGE_CASE_DAYS = [
    "",
    "unknown",
    "20190230",
    "2019041",
    "2019032x",
    "a/b=c",
    "19700101",
    "20400101",
]
_EDGE_CASE_NUMBERS = [
    "x",
    "",
    "1.5",
    " 1",
    "1 ",
    "+1",
    "007",
    "-0",
    "１",
    str(2**31),
    str(2**63),
]


def write_edge_case_snapshot(output_dir, seed):
    rng = random.Random(seed)
    history = _generate_events(
        rng, _UIDS, [-44, -30, -29, -20, -14, -8, -7, -2, -1, 0, 0, 0, 1, 1]
    )
    history += _generate_events(rng, ["fresh1", "fresh2", "fresh3"], [0], visits=4)
    uploaded = _generate_events(
        rng, [*_UIDS, "new1", "new2", "new3"], [0, 2, 4, 5, 6, 16, 17, 18]
    )
    uploaded += rng.sample(history, 40)
    messages = _generate_messages(rng, uploaded)
    base_ip = 10 << 24
    return write_snapshot(
        output_dir,
        user_behavior=_generate_stored_rows(rng, history),
        behavior_log=[
            (rng.choice(["a.log", "b c+%41.log"]), f"2019042{rng.randrange(4)}", text)
            for text in _generate_lines(
                rng, rng.sample(uploaded, len(uploaded) - 50), "\t"
            )
        ]
        + [("links.log", "20190425", text) for text in _generate_household_lines()]
        + [("", "", line(uid="from a nameless upload"))],
        behavior_messages=rng.sample(messages, len(messages)),
        day_files=[
            (rng.choice(["20190211", "20190212", "007", "odd name"]), text)
            for text in _generate_lines(rng, history[:300], ",")
        ],
        event_files=[
            {**row, "file_id": rng.randrange(3)}
            for row in _generate_stored_rows(rng, uploaded[:300])
        ],
        erasure_requests=[(uid,) for uid in ("7", "7", "m1", "x", "", None, "nobody")],
        video_catalog=[
            *(
                (str(n), n % 3, n // 5, rng.choice([60, 60, 100, None]))
                for n in range(9, 19)
            ),
            ("", 0, 9, 0),
            ("unwatched", 5, 2, 30),
        ],
        ip_ranges=[
            (base_ip, base_ip + 3 * 65536, "wide"),
            (base_ip + 9, base_ip + 265, "nested"),
            (base_ip + 10, base_ip + 10, None),
            (base_ip + 266, base_ip + 511, ""),
            (base_ip + 65535, base_ip + 65536, "across blocks"),
            (base_ip + 255, base_ip + 1, "reversed"),
            (-5, 0, "below zero"),
            (2**32 - 1, 2**40, "beyond the top"),
        ],
        vip_users=[("m1",), ("m1",), ("m2",), (None,), (" 7",), ("absent",)],
        unpayment_record=[
            ("f1",),
            ("m1",),
            ("a",),
            ("gone",),
            ("chain0",),
            ("chain30",),
        ],
        topic_offsets=[
            (consumer, topic, part_id, offset)
            for consumer in ("vip_increment", "abnormal_orders")
            for topic in ("user_behavior", "staging")
            for part_id, offset in ((0, 1100), (1, 5), (2, 10**9), (9, 77))
        ],
        vip_increment_analysis=[
            (province, day, count)
            for province, count in (("wide", 5), ("gone", None))
            for day in ("20190101", "20190413", "20190417", "20190418")
        ],
    )


def _generate_events(rng, uids, day_offsets, visits=130):
    """Generate events for visits that start just before midnight or a time bucket boundary."""
    events = []
    for _ in range(visits):
        uid = rng.choice(uids)
        midnight = MIDNIGHT + rng.choice(day_offsets) * _DAY
        time = rng.choice([midnight, midnight | 0xFFFF]) - rng.choice(
            [3, 8, 1801, 4000]
        )
        is_burst = rng.random() < 0.25
        for _ in range(rng.randrange(1, 20)):
            time += rng.choice(
                _EVENT_GAP_SECONDS[:9] if is_burst else _EVENT_GAP_SECONDS
            )
            fields = {
                name: rng.choice(values) for name, values in _FIELD_CHOICES.items()
            }
            if is_burst:
                fields["event_key"] = "enterOrderPage"
            video_start = rng.choice(
                [time - time % 100] * 9 + [0, -_LONG_MAX, _LONG_MAX]
            )
            video_end = (
                time
                - time % 100
                + rng.choice([-1, 0, 6, 59, 60, 100, 3600, 7300, _DAY + 1])
            )
            times = {
                "event_time": time,
                "start_video_time": video_start,
                "end_video_time": video_end,
            }
            day = datetime.datetime.fromtimestamp(time, _SITE_TIMEZONE).strftime(
                "%Y%m%d"
            )
            events.append(make_event(uid=uid, dt=day, **times, **fields))
    duplicates = [
        {**row, "level": rng.choice([1, 9])} for row in events if rng.random() < 0.1
    ]
    return events + duplicates


def _generate_stored_rows(rng, events):
    rows = []
    for original in events:
        row = dict(original)
        if rng.random() < 0.03:
            row["dt"] = rng.choice(_EDGE_CASE_DAYS)
        if rng.random() < 0.02:
            row["event_time"] = rng.choice(
                [-7, -6, 0, 9_999_999_999, 10**10, _LONG_MAX // 2]
            )
        row.update({name: None for name in EVENT_FIELDS if rng.random() < 0.03})
        rows += [row] * rng.choice([1] * 9 + [3])
    return rng.sample(rows, len(rows))


def _generate_lines(rng, events, separator):
    for row in events:
        text = line(separator, **row)
        numeric_override = {rng.choice(NUMERIC_FIELDS): rng.choice(_EDGE_CASE_NUMBERS)}
        malformed_lines = [
            "",
            separator * 20,
            text + separator * 2,
            text + separator + "extra",
            text.rpartition(separator)[0] + separator,
            line(separator, **{**row, **numeric_override}),
            line(
                separator, **{**row, "event_time": rng.choice([-1, 10**10, _LONG_MAX])}
            ),
        ]
        yield rng.choice(malformed_lines) if rng.random() < 0.15 else text


def _generate_household_lines():
    """Yield lines for a long household chain, one phone at the sharing limit and one over it."""
    for i in range(40):
        home_network = {"net_config": "WIFI", "ip": f"home{(i + 1) // 2}"}
        yield line(uid=f"chain{i}", phone=f"home{i // 2}", **home_network)
    for user_count in (10, 11):
        yield from (
            line(uid=f"of{user_count}-{i}", phone=str(user_count))
            for i in range(user_count)
        )


def _generate_messages(rng, events):
    delays = [0.2] * 20 + [
        0,
        1,
        3600,
        3600.9,
        3601,
        -3600,
        -3601,
        12 * _DAY,
        13 * _DAY,
        -2 * _DAY,
    ]
    arrivals = sorted(
        (row["event_time"] + rng.choice(delays), text)
        for row, text in zip(events, _generate_lines(rng, events, "\t"))
    )
    offsets, messages = {}, []
    for arrival, text in arrivals:
        partition = (
            rng.choice([0, 0, 1, 1, 2, 3, 3]),
            rng.choice(["user_behavior"] * 9 + ["x"]),
        )
        offsets[partition] = offsets.get(partition, 1000) + rng.choice(
            [1] * 150 + [2, 5, 200_000]
        )
        text = rng.choice([text] * 60 + [None, f"{text}\n", f"{text}\r\n"])
        messages.append(message(offsets[partition], text, arrival, *partition))
    return messages
