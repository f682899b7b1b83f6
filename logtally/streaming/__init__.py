"""Streaming: sources, the exactly-once counter job, windowed and top-pages streams, stores."""
