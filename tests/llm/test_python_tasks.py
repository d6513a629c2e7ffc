"""What Python workers keep from task to task."""

import weakref

from quadra.llm.python_tasks import forget_others, kept


class Words(dict):
    """Stands for the words that an encoder knows."""


def test_workers_keep_one_object():
    first = weakref.ref(kept("encoder", Words))
    assert kept("encoder", Words) is first()
    second = weakref.ref(kept("marks", Words))
    assert first() is None and second() is not None


def test_tasks_of_another_function_free_what_was_kept():
    forget_others(test_workers_keep_one_object)
    words = weakref.ref(kept("encoder", Words))
    forget_others(test_workers_keep_one_object)
    assert words() is not None
    forget_others(kept)
    assert words() is None
