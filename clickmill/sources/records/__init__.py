"""TFRecord files of ``Example`` messages, the data interchange format used by training tools."""

__all__ = []
