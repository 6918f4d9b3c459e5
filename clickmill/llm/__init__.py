"""Text corpus preprocessing for language-model training.

Extraction, language and quality filters, near-duplicate removal, scoring, decontamination, licence
scans, chat threading and sequence packing. Nothing else in the library depends on this package.
"""
