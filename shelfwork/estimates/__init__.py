"""Approximate queries that use sketches and sampling to trade bounded error for lower cost."""
