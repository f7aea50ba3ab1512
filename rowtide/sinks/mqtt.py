"""Publishing capture records to MQTT routes.

Records are routed by topic through a literal map of routes, hash-partitioned
by (target, key) so that one key's messages are published by one task, sorted
by position inside the task, and handed to a client made per partition by a
factory. Order per key is guaranteed, so a key's messages cannot be split
across tasks; a very hot key bounds the time of the task that holds it.
Delivery is at least once (QoS 1): a retried task may publish a message again,
which consumers must tolerate.

Every message that the broker has acknowledged becomes a receipt, which Spark
writes to a shared folder: a lost task's receipts are written again by its
successor and counted once.

``PahoClientFactory`` talks to a broker when the ``paho-mqtt`` package is
installed. ``DryRunClient`` sends nothing and acknowledges everything, so a job
can be checked by its receipts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Capture topic -> MQTT route, and the route of the enriched orders view.
ROUTES = {
    "erp.APP.CUSTOMERS": "mqtt/customers",
    "erp.APP.ORDERS": "mqtt/orders",
    "erp.APP.ORDER_ITEMS": "mqtt/orderitems",
}
AGGREGATES_ROUTE = "orders/aggregates"

RECEIPT_SCHEMA = ("target string, key string, payload string, kafka_partition int, kafka_offset bigint, "
                  "sent_no bigint")


class DryRunClient:
    """Takes messages without sending them."""

    def publish(self, target: str, payload: str, qos: int) -> None:
        pass

    def wait(self) -> None:
        """Return once every message published so far is acknowledged."""

    def close(self) -> None:
        pass


class PahoClient:
    """A broker connection; messages stay in flight together until :meth:`wait`."""

    def __init__(self, host: str, port: int):
        import paho.mqtt.client as mqtt

        self._client = mqtt.Client(client_id=f"rowtide-{uuid.uuid4().hex[:8]}")
        self._client.connect(host, port)
        self._client.loop_start()
        self._in_flight: list = []

    def publish(self, target: str, payload: str, qos: int) -> None:
        self._in_flight.append(self._client.publish(target, payload, qos=qos))

    def wait(self) -> None:
        for message in self._in_flight:
            message.wait_for_publish()
        self._in_flight.clear()

    def close(self) -> None:
        self._client.loop_stop()
        self._client.disconnect()


class PahoClientFactory:
    """Clients for a real broker; requires the ``paho-mqtt`` package on executors."""

    def __init__(self, host: str, port: int = 1883):
        self.host = host
        self.port = port

    def __call__(self) -> PahoClient:
        return PahoClient(self.host, self.port)


def publish(messages: DataFrame, receipts: str, client_factory: Callable = DryRunClient, qos: int = 1) -> DataFrame:
    """Publish ``target, key, payload`` rows, keeping each key's order by position.

    ``messages`` also carries ``kafka_partition`` and ``kafka_offset``; rows of
    one (target, key) are published by a single task in that order. Returns the
    receipts written to the folder ``receipts``; ``sent_no`` counts a task's
    messages in the order sent.
    """
    columns = ["target", "key", "payload", "kafka_partition", "kafka_offset"]
    ordered = (messages.select(*columns).repartition("target", "key")
                       .sortWithinPartitions("target", "key", "kafka_partition", "kafka_offset"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, sent = client_factory(), 0
        try:
            for batch in batches:
                for target, payload in zip(batch.column("target").to_pylist(), batch.column("payload").to_pylist()):
                    client.publish(target, payload, qos)
                client.wait()
                numbers = pa.array(range(sent, sent + batch.num_rows), "int64")
                sent += batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns, numbers], names=[*columns, "sent_no"])
        finally:
            client.close()

    ordered.mapInArrow(send, RECEIPT_SCHEMA).write.mode("errorifexists").parquet(receipts)
    return messages.sparkSession.read.schema(RECEIPT_SCHEMA).parquet(receipts)
