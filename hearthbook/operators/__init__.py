"""DataFrame transformations. None of them modifies a stored table.

``frames``, ``joins``, ``numbering``, ``quantiles``, ``components`` and ``sampling`` are
domain-agnostic. They handle data skew so that a very large household, hot key or duplicate group
does not end up in a single task. The bookkeeping modules are built on top of them.
"""
