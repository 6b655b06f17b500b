"""Live tables maintained by Structured Streaming.

Events can arrive weeks late and must still be counted, so no stream uses a watermark. Each table converges
to the same result regardless of batch boundaries and arrival order.
"""
