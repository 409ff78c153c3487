"""Schema registry: one canonical schema per table and topic, Spanish names kept.

Ids are 64-bit, money is ``DECIMAL(10,2)`` so sums are exact, and landed
booking dates stay text until a job parses them strictly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


RESERVAS = _struct(("id_reserva", _L), ("id_cliente", _L), ("fecha_llegada", _S),
                   ("fecha_salida", _S), ("tipo_habitacion", _S), ("preferencias_comida", _S),
                   ("id_habitacion", _L), ("id_restaurante", _L))
CLIENTES = _struct(("id_cliente", _L), ("nombre", _S), ("direccion", _S),
                   ("preferencias_alimenticias", _S))
MENUS = _struct(("id_menu", _L), ("precio", _MONEY), ("disponibilidad", T.BooleanType()),
                ("id_restaurante", _L))
PLATOS = _struct(("id_plato", _L), ("nombre", _S), ("ingredientes", _S), ("alergenos", _S))
RELACIONES = _struct(("id_menu", _L), ("id_plato", _L))
HABITACIONES = _struct(("numero_habitacion", _L), ("categoria", _S), ("tarifa_por_noche", _MONEY))
RESTAURANTES = _struct(("id_restaurante", _L), ("nombre", _S), ("ciudad", _S))
HOTELES = _struct(("id_hotel", _L), ("nombre_hotel", _S), ("direccion_hotel", _S),
                  ("empleados", T.ArrayType(_L)))
EMPLEADOS = _struct(("id_empleado", _L), ("nombre", _S), ("posicion", _S),
                    ("fecha_contratacion", T.DateType()))
POSICIONES = _struct(("report_id", _L), ("vehicle_id", _S), ("time_received", T.TimestampType()),
                     ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
                     ("speed_kmh", T.DoubleType()))
RESERVA_TEXTOS = _struct(("archivo", _S), ("contenido", _S))

#: Row shape of a topic record, as the Kafka source delivers it.
TOPIC_RECORD = _struct(("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S),
                       ("partition", _I), ("offset", _L), ("timestamp", T.TimestampType()),
                       ("timestampType", _I))

TABLES = {
    "reservas": RESERVAS, "clientes": CLIENTES, "menus": MENUS, "platos": PLATOS,
    "relaciones": RELACIONES, "habitaciones": HABITACIONES, "restaurantes": RESTAURANTES,
    "hoteles": HOTELES, "empleados": EMPLEADOS, "posiciones": POSICIONES,
    "reserva_textos": RESERVA_TEXTOS, "mensajes": TOPIC_RECORD,
}

#: Primary key of each keyed table.
KEYS = {"reservas": "id_reserva", "clientes": "id_cliente", "menus": "id_menu",
        "platos": "id_plato", "habitaciones": "numero_habitacion",
        "restaurantes": "id_restaurante", "hoteles": "id_hotel", "empleados": "id_empleado"}

#: Topic names of the four message streams.
TOPIC_BOOKINGS = "reservas_stream"
TOPIC_GUESTS = "clientes_stream"
TOPIC_MENUS = "menus_stream"
TOPIC_SALES = "sales_stream"
