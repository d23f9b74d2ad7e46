"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark, because tickets can arrive weeks late or be redelivered and must still be
counted exactly once. State is therefore kept in RocksDB or stored tables rather than on the heap.
"""

from basketlens.streaming.sales import CleanSales, LabelSales, StoreSales
from basketlens.streaming.shoppers import MemberTickets

STREAMING_TABLES = {
    table.name: table
    for table in (
        CleanSales,
        StoreSales,
        MemberTickets,
        LabelSales,
    )
}
