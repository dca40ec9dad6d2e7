"""Forum analyses, implemented as DataFrame transformations.

Unless documented otherwise, ``questions`` is the typed DataFrame returned by
:func:`forumscope.plans.normalize.type_questions`, ``tags`` has one ``(id, tag)`` row per
tag assigned to a question, ``stop_words`` has a ``word`` column and ``terms`` has the columns
``term``, ``list_name`` and ``list_pos``.
"""
