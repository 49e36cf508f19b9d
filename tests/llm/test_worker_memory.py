"""What a worker keeps between its tasks."""

from vigie.llm import worker_memory


def test_one_thing_is_kept_at_a_time():
    first = worker_memory.keep("first", list)
    assert worker_memory.keep("first", list) is first
    second = worker_memory.keep("second", list)
    assert worker_memory.keep("second", list) is second
    assert worker_memory.keep("first", list) is not first
    again = worker_memory.keep("first", list)
    worker_memory.drop_kept()
    assert worker_memory.keep("first", list) is not again
    worker_memory.drop_kept()
