"""Batch jobs that modify the store. Each can be interrupted at any point and safely rerun."""
