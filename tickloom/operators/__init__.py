"""DataFrame -> DataFrame operators.  Stateless ones serve batch and stream alike."""
