"""Read and write web archives in the ``.warc.zst`` format."""
